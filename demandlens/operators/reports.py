"""Tables that answer the commentary questions: yearly and monthly patterns,
outliers and direction, and the text handed to a writer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The fixed commentary question used when a series has none of its own.
DEFAULT_QUESTION = "Describe the yearly and monthly trends, the outliers and the direction of this series."


def yearly_trend(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total, months covered and year-on-year change per calendar year."""
    yearly = series.groupBy(*keys, F.year("month").alias("year")).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("months"))
    prev = F.lag("total").over(Window.partitionBy(*keys).orderBy("year"))
    return yearly.withColumn("yoy", F.when(prev != 0, (F.col("total") - prev) / prev)) \
        .select(*keys, F.col("year").cast("int"), "total", "months", "yoy")


def monthly_profile(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean per calendar month and its ratio to the series' overall mean."""
    per = series.groupBy(*keys, F.month("month").alias("month_of_year")).agg(
        F.sum("value").alias("_s"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys)
    overall = F.sum("_s").over(w) / F.sum("_n").over(w)
    mean = F.col("_s") / F.col("_n")
    return per.select(*keys, F.col("month_of_year").cast("int"), mean.alias("mean"),
                      F.when(overall != 0, mean / overall).alias("ratio"))


def slope_direction(slope: Column) -> Column:
    """'up', 'down' or 'flat' from the sign of a slope."""
    return F.when(slope > 0, "up").when(slope < 0, "down").otherwise("flat")


def trend_direction(series: DataFrame, keys: Sequence[str], t_col: str = "t") -> DataFrame:
    """Least-squares slope over the whole series, rounded, and its sign."""
    if t_col not in series.columns:
        first = F.min("month").over(Window.partitionBy(*keys))
        series = series.withColumn(t_col, F.months_between("month", first))
    agg = series.groupBy(*keys).agg(F.regr_slope("value", F.col(t_col).cast("double")).alias("_s"))
    slope = F.round("_s", 6) + F.lit(0.0)
    return agg.select(*keys, slope.alias("slope"), slope_direction(slope).alias("direction"))


def _month_line(entry: Column) -> Column:
    return F.concat(F.date_format(entry["month"], "yyyy-MM"), F.lit(" "),
                    F.format_string("%.1f", entry["value"]))


def series_table_text(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series: the 'date value' table with one line per month, in order.

    The collected list has one entry per month of the series, so it is
    bounded by the length of the date range, not by the number of lines.
    """
    rows = F.sort_array(F.collect_list(F.struct("month", "value")))
    return series.groupBy(*keys).agg(
        F.concat(F.lit("date value\n"), F.array_join(F.transform(rows, _month_line), "\n"))
        .alias("table_text"))


def series_prompt(series: DataFrame, keys: Sequence[str],
                  question: str = DEFAULT_QUESTION) -> DataFrame:
    """Commentary input text: the question, a blank line, the month table."""
    table = series_table_text(series, keys)
    return table.select(*keys, F.concat(F.lit(question), F.lit("\n\n"), F.col("table_text"))
                        .alias("prompt_text"))


def year_on_year_parts(parts: DataFrame, months: DataFrame, keys: Sequence[str], part: str, first_day: str) -> DataFrame:
    """Split the change of some months against one year earlier over parts of a series.

    ``parts`` has the monthly ``value`` of each ``part``, ``months`` the months to
    explain with their ``side``. Every part with a value in the month or a year
    before gives one row. The values of a year before are moved to the month that
    they explain and summed beside its own, so no join of the two is needed and
    parts without a name stay together. Months within a year of ``first_day``, with
    which the series begins, have nothing to compare with.
    """
    none = F.lit(0.0)
    own = parts.select(*keys, "month", part, F.col("value").alias("quantity"), none.alias("year_before"))
    earlier = parts.select(*keys, F.add_months("month", 12).alias("month"), part, none.alias("quantity"), F.col("value").alias("year_before"))
    summed = own.unionByName(earlier).join(months.select(*keys, "month", "side"), [*keys, "month"]).groupBy(*keys, "month", "side", part).agg(
        F.sum("quantity").alias("quantity"), F.sum("year_before").alias("year_before"))
    comparable = F.col("month") >= F.add_months(F.to_date(F.lit(first_day)), 12)
    return summed.withColumn("year_before", F.when(comparable, F.col("year_before"))).withColumn("change", F.col("quantity") - F.col("year_before"))
