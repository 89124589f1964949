"""Monthly and daily demand series, calendar spines and gap filling.

Order lines are aggregated before anything is joined: ``groupBy`` runs a
partial aggregate in each task, so a hot model or customer collapses to one
row per task before the shuffle. Only the small per-series totals meet the
spine, which is generated per series with ``explode(sequence(...))`` rather
than a join against a calendar table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.dates import month_start
from demandlens.functions.text import ATTRIBUTES
from demandlens.session import cut_lineage


def _date(value: str | Column) -> Column:
    return F.to_date(F.lit(value)) if isinstance(value, str) else value


def month_sequence(start: str | Column, end: str | Column) -> Column:
    """Array of month starts from the month of ``start`` to that of ``end``."""
    return F.sequence(month_start(_date(start)), month_start(_date(end)), F.expr("INTERVAL 1 MONTH"))


def day_sequence(start: str | Column, end: str | Column) -> Column:
    """Array of every day from ``start`` to ``end``, both included."""
    return F.sequence(_date(start), _date(end), F.expr("INTERVAL 1 DAY"))


def sum_quantity(col: str = "quantity") -> Column:
    """Summed quantity as a double; null quantities add nothing."""
    return F.coalesce(F.sum(col).cast("double"), F.lit(0.0))


def monthly_totals(counting: DataFrame, keys: Sequence[str], value_col: str = "quantity") -> DataFrame:
    """Summed quantity per series and month, only for months with lines."""
    return counting.groupBy(*keys, "month").agg(sum_quantity(value_col).alias("value"))


def calendar_spine(series_keys: DataFrame, keys: Sequence[str], start: str | Column,
                   end: str | Column, unit: str = "month", name: str | None = None) -> DataFrame:
    """Every month (or day) of the range for each row of ``series_keys``."""
    name = name or unit
    seq = month_sequence(start, end) if unit == "month" else day_sequence(start, end)
    return series_keys.select(*keys, F.explode(seq).alias(name))


def gap_fill(spine: DataFrame, totals: DataFrame, keys: Sequence[str], time_col: str = "month",
             value_col: str = "value") -> DataFrame:
    """Left-join totals onto the spine; missing periods become 0."""
    return (spine.join(totals, [*keys, time_col], "left")
            .select(*keys, time_col, F.coalesce(F.col(value_col), F.lit(0.0)).alias(value_col)))


def dense_series(totals: DataFrame, keys: Sequence[str], time_col: str, periods: Column) -> DataFrame:
    """Spread sparse per-period totals over every period of ``periods``.

    Each series' totals are gathered into one map (at most one entry per
    period of the range, so bounded by the range length) and the period
    sequence is exploded against it. The lines are aggregated once and no
    join is needed, so they are scanned once.
    """
    per_series = totals.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(time_col, "value"))).alias("_totals"))
    spread = per_series.select(*keys, "_totals", F.explode(periods).alias(time_col))
    return spread.select(*keys, time_col, F.coalesce(F.try_element_at("_totals", F.col(time_col)),
                                                     F.lit(0.0)).alias("value"))


def monthly_series(counting: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Gap-free monthly series for every key combination that has a line.

    ``counting`` holds counting lines with a ``month`` column. The result has
    one row per series and month of the range, value 0 where nothing is due.
    """
    return dense_series(monthly_totals(counting, keys), keys, "month", month_sequence(start, end))


def daily_totals(counting: DataFrame, keys: Sequence[str], day_col: str = "due_date") -> DataFrame:
    """Summed quantity per series and day, for days that have lines."""
    return counting.groupBy(*keys, day_col).agg(sum_quantity().alias("value"))


def daily_series(counting: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Gap-free daily series (column ``day``) for every series with a line."""
    totals = daily_totals(counting, keys).withColumnRenamed("due_date", "day")
    return dense_series(totals, keys, "day", day_sequence(start, end))


def month_index(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Year-month text and 0-based position of each series month.

    Series are dense, so the position is the number of months since the
    series' first month.
    """
    first = F.min("month").over(Window.partitionBy(*keys))
    return series.select(*keys, "month", F.date_format("month", "yyyy-MM").alias("month_text"),
                         F.months_between("month", first).cast("int").alias("t"))


def series_catalog(counting: DataFrame) -> DataFrame:
    """Every product selection present among the counting lines."""
    return counting.groupBy(*ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("lines"),
        sum_quantity().alias("quantity"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"))


def demand_by_customer_type(lines_in_range: DataFrame, customers: DataFrame, start: str, end: str,
                            unknown: str = "unknown") -> DataFrame:
    """Monthly demand and line count per customer type.

    Lines are first reduced to one row per customer and month, so the join
    with the customer table sees a small input whatever the skew of the
    largest distributor.
    """
    per_customer = lines_in_range.groupBy("customer_code", "month").agg(
        F.sum("quantity").alias("_q"), F.count(F.lit(1)).alias("_n"))
    types = customers.select("customer_code", "customer_type")
    typed = per_customer.join(types, "customer_code", "left").withColumn(
        "customer_type", F.coalesce("customer_type", F.lit(unknown)))
    # Small (types x months) and read twice below, so stored once: the lines
    # are scanned a single time.
    totals = cut_lineage(typed.groupBy("customer_type", "month").agg(
        F.coalesce(F.sum("_q").cast("double"), F.lit(0.0)).alias("value"),
        F.sum("_n").alias("lines")))
    spine = calendar_spine(totals.select("customer_type").distinct(), ["customer_type"], start, end)
    return (spine.join(totals, ["customer_type", "month"], "left")
            .select("customer_type", "month", F.coalesce("value", F.lit(0.0)).alias("value"),
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def monthly_gross_profit(amounts: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Summed amounts per series and due month; nulls are skipped."""
    return amounts.groupBy(*keys, "month").agg(
        F.sum("order_amount").alias("order_amount"),
        F.sum("variable_cost").alias("variable_cost"),
        F.sum("gross_profit").alias("gross_profit"))
