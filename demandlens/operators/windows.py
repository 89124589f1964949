"""Window operators on dense monthly series.

A series has exactly one row per month, so row frames are month frames. All
windows share ``partitionBy(*keys)``; Spark plans one exchange for them and
sorts once. Series are short (one row per month), so a window partition is
never large; these windows are never applied to order lines.

A frame that reaches outside the series gives null, never a partial mean.
Sums of whole-number demand are exact in double precision, so each mean is
one exact sum followed by one division.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: Sequence[str]):
    """Rows of one series in month order."""
    return Window.partitionBy(*keys).orderBy("month")


def with_position(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``t`` (0-based month position) and ``n`` (series length)."""
    w = series_window(keys)
    return series.withColumns({
        "t": (F.row_number().over(w) - 1).cast("int"),
        "n": F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("int"),
    })


def frame_sum(keys: Sequence[str], lo: int, hi: int, col: str = "value") -> Column:
    """Sum over the row frame ``t+lo .. t+hi`` of each series."""
    return F.sum(col).over(series_window(keys).rowsBetween(lo, hi))


def frame_mean(keys: Sequence[str], lo: int, hi: int, col: str = "value") -> Column:
    """Mean of rows ``t+lo .. t+hi``; null unless the whole frame is inside."""
    inside = (F.col("t") + lo >= 0) & (F.col("t") + hi <= F.col("n") - 1)
    return F.when(inside, frame_sum(keys, lo, hi, col) / float(hi - lo + 1))


def double_centered(keys: Sequence[str], width: int, col: str = "value") -> Column:
    """The 2 x ``width`` centred mean for an even width.

    Average of the means over ``t-w/2 .. t+w/2-1`` and ``t-w/2+1 .. t+w/2``,
    written as one division of the two exact sums.
    """
    h = width // 2
    inside = (F.col("t") - h >= 0) & (F.col("t") + h <= F.col("n") - 1)
    total = frame_sum(keys, -h, h - 1, col) + frame_sum(keys, -h + 1, h, col)
    return F.when(inside, total / float(2 * width))


def difference(series: DataFrame, keys: Sequence[str], lag: int = 1, name: str = "diff1") -> DataFrame:
    """``value[t] - value[t - lag]``; null for the first ``lag`` months."""
    return series.withColumn(name, F.col("value") - F.lag("value", lag).over(series_window(keys)))


def trailing_mean(series: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """Mean of this month and the previous ``n - 1``."""
    s = with_position(series, keys)
    return s.withColumn(f"ma{n}", frame_mean(keys, -(n - 1), 0)).drop("t", "n")


def centered_means(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Centred 5-, 4- and 12-month means; even windows lean to the past."""
    s = with_position(series, keys)
    return s.withColumns({
        "ma5_center": frame_mean(keys, -2, 2),
        "ma4_center": frame_mean(keys, -2, 1),
        "ma12_center": frame_mean(keys, -6, 5),
    }).drop("t", "n")


def weighted_mean(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Centred mean with weights 1/8, 1/4, 1/4, 1/4, 1/8."""
    s = with_position(series, keys)
    w = series_window(keys)
    v = F.col("value")
    total = (F.lag(v, 2).over(w) + 2 * F.lag(v, 1).over(w) + 2 * v + 2 * F.lead(v, 1).over(w)
             + F.lead(v, 2).over(w))
    inside = (F.col("t") >= 2) & (F.col("t") <= F.col("n") - 3)
    return s.withColumn("wma5", F.when(inside, total / 8.0)).drop("t", "n")


def double_centered_means(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``true_ma4`` (2x4) and ``trend`` (2x12) centred moving averages."""
    s = with_position(series, keys)
    return s.withColumns({
        "true_ma4": double_centered(keys, 4),
        "trend": double_centered(keys, 12),
    }).drop("t", "n")


def moving_averages(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Position, the centred means and both double-centred means in one pass."""
    s = with_position(series, keys)
    return s.withColumns({
        "ma5_center": frame_mean(keys, -2, 2),
        "ma4_center": frame_mean(keys, -2, 1),
        "true_ma4": double_centered(keys, 4),
        "trend": double_centered(keys, 12),
    })


def median_impute(series: DataFrame, keys: Sequence[str], source: str = "trend") -> DataFrame:
    """Fill the edge gaps of four moving averages with the median of ``source``.

    All four use the median of the 2x12 trend, not their own; the median is
    null when the trend has no value (series shorter than 13 months).
    """
    s = moving_averages(series, keys)
    s = s.withColumn("_median", F.median(source).over(Window.partitionBy(*keys)))
    return s.withColumns({
        "trend_f": F.coalesce("trend", "_median"),
        "true_ma4_f": F.coalesce("true_ma4", "_median"),
        "ma5_center_f": F.coalesce("ma5_center", "_median"),
        "ma4_center_f": F.coalesce("ma4_center", "_median"),
    }).drop("_median")


def seasonal_decompose(series: DataFrame, keys: Sequence[str], period: int = 12) -> DataFrame:
    """Additive decomposition into trend, seasonal and residual parts.

    ``trend`` is the 2x12 centred mean. The seasonal part of phase j is the
    mean of the detrended values of that phase, centred over the 12 phases
    (not over rows). The phase window partitions by the series keys plus the
    phase, which the series' hash partitioning already satisfies, so it adds
    a sort but no exchange. Series shorter than two periods get nulls.
    """
    s = with_position(series, keys).withColumn("trend", double_centered(keys, period))
    s = s.withColumns({"_phase": F.col("t") % period, "_d": F.col("value") - F.col("trend")})
    phase_w = Window.partitionBy(*keys, "_phase")
    s = s.withColumns({
        "_p": F.avg("_d").over(phase_w),
        "_first": F.row_number().over(phase_w.orderBy("month")) == 1,
    })
    all_w = Window.partitionBy(*keys).orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    s = s.withColumn("_pbar", F.sum(F.when(F.col("_first"), F.col("_p"))).over(all_w) / float(period))
    ok = F.col("n") >= 2 * period
    seasonal = F.when(ok, F.col("_p") - F.col("_pbar"))
    return s.select(*keys, "month", "value",
                    F.when(ok, F.col("trend")).alias("trend"),
                    seasonal.alias("seasonal"),
                    F.when(ok, F.col("_d") - seasonal).alias("resid"))


def lag_matrix(series: DataFrame, keys: Sequence[str], window: int = 12) -> DataFrame:
    """Rows of the ``window`` previous values (oldest first) and the target."""
    w = series_window(keys)
    lags = F.array(*[F.lag("value", k).over(w) for k in range(window, 0, -1)])
    s = with_position(series, keys).withColumn("lags", lags)
    return s.where(F.col("t") >= window).select(*keys, "month", "lags", F.col("value").alias("target"))
