"""Summary statistics, histograms, quantiles and outlier fences per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def describe_series(series: DataFrame, keys: Sequence[str], col: str = "value",
                    count_name: str = "n_months") -> DataFrame:
    """Count, mean, sample deviation, min, linear-interpolated quartiles, max."""
    q = F.percentile(col, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (series.groupBy(*keys)
            .agg(F.count(col).alias(count_name), F.avg(col).alias("mean"),
                 F.stddev_samp(col).alias("std"), F.min(col).cast("double").alias("min"),
                 q.alias("_q"), F.max(col).cast("double").alias("max"))
            .select(*keys, count_name, "mean", "std", "min", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max"))


def histogram(series: DataFrame, keys: Sequence[str], bins: int | str = 30, col: str = "value") -> DataFrame:
    """Counts in equal-width bins from the series' minimum to its maximum.

    Edges are ``lo + i * (hi - lo) / bins``, the last edge being ``hi``. Bins
    are closed on the left; the last also on the right. A constant series
    uses ``[v - 0.5, v + 0.5]``. Every bin appears, empty ones with count 0.
    ``bins`` is a number or the name of a per-series column.
    """
    nbins = F.col(bins) if isinstance(bins, str) else F.lit(bins)
    extra = [bins] if isinstance(bins, str) else []
    w = Window.partitionBy(*keys)
    s = series.select(*keys, *extra, F.col(col).alias("_v"))
    s = s.withColumns({"_min": F.min("_v").over(w), "_max": F.max("_v").over(w)})
    s = s.withColumns({
        "_lo": F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")),
        "_hi": F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")),
        "_nb": nbins,
    })
    s = s.withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.col("_nb"))

    def edge(i):
        return F.when(i == F.col("_nb"), F.col("_hi")).otherwise(i * F.col("_step") + F.col("_lo"))

    guess = F.least(F.greatest(F.floor((F.col("_v") - F.col("_lo")) / F.col("_step")).cast("int") + 1,
                               F.lit(1)), F.col("_nb"))
    s = s.withColumn("_b", guess)
    s = s.withColumn("_b", F.when(F.col("_v") < edge(F.col("_b") - 1), F.col("_b") - 1)
                     .when((F.col("_b") < F.col("_nb")) & (F.col("_v") >= edge(F.col("_b"))), F.col("_b") + 1)
                     .otherwise(F.col("_b")))
    counts = s.groupBy(*keys, F.col("_b").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    ranges = s.groupBy(*keys).agg(F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"),
                                  F.first("_nb").alias("_nb"), F.first("_step").alias("_step"))
    spine = ranges.select(*keys, "_lo", "_hi", "_nb", "_step",
                          F.explode(F.sequence(F.lit(1), F.col("_nb"))).alias("bin"))
    return (spine.join(counts, [*keys, "bin"], "left")
            .select(*keys, F.col("bin").cast("int").alias("bin"),
                    edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def iqr_anomalies(series: DataFrame, keys: Sequence[str], time_col: str = "month",
                  k: float = 1.5) -> DataFrame:
    """Periods outside ``[q1 - k*IQR, q3 + k*IQR]`` of the series' values."""
    w = Window.partitionBy(*keys)
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).over(w)
    s = series.withColumn("_q", q)
    iqr = F.col("_q")[1] - F.col("_q")[0]
    s = s.withColumns({"lower": F.col("_q")[0] - k * iqr, "upper": F.col("_q")[1] + k * iqr})
    side = F.when(F.col("value") < F.col("lower"), "low").when(F.col("value") > F.col("upper"), "high")
    return (s.withColumn("side", side).where(F.col("side").isNotNull())
            .select(*keys, time_col, "value", "lower", "upper", "side"))


def approx_quartiles(series: DataFrame, keys: Sequence[str], accuracy: int = 10000,
                     count_name: str = "n_days") -> DataFrame:
    """Approximate quartiles within ``1 / accuracy`` relative rank error.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    work is a partial aggregate per task and a small merge per series.
    """
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (series.groupBy(*keys).agg(F.count("value").alias(count_name), q.alias("_q"))
            .select(*keys, count_name, F.col("_q")[0].cast("double").alias("q1"),
                    F.col("_q")[1].cast("double").alias("median"),
                    F.col("_q")[2].cast("double").alias("q3")))


def approx_anomalies(series: DataFrame, keys: Sequence[str], time_col: str = "day",
                     k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Periods outside the 1.5-IQR fences of approximate quartiles."""
    quart = approx_quartiles(series, keys, accuracy).select(*keys, "q1", "q3")
    s = series.join(quart, list(keys))
    iqr = F.col("q3") - F.col("q1")
    side = (F.when(F.col("value") < F.col("q1") - k * iqr, "low")
            .when(F.col("value") > F.col("q3") + k * iqr, "high"))
    return (s.withColumn("side", side).where(F.col("side").isNotNull())
            .select(*keys, time_col, "value", "side"))
