"""Forecasting features: split, Fourier terms, logs, trend lines and horizons."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.numbers import round_half_even
from demandlens.operators.windows import median_impute, with_position

# Offset added before taking logs, so a zero month has a finite log.
LOG_EPS = 1e-9
# Fourier terms: period 24 months and 6 sine-cosine pairs.
FOURIER_PERIOD = 24
FOURIER_ORDER = 6

MA_FEATURES = ["value_log", "true_ma4_log", "trend_log"]
FOURIER_FEATURES = ["trend_1"] + [f"seasonal_{i}" for i in range(2 * FOURIER_ORDER)]
# Feature options of the forecast: moving averages, Fourier terms, or both.
FEATURE_OPTIONS = {
    "option1": MA_FEATURES,
    "option2": ["value_log"] + FOURIER_FEATURES,
    "option3": MA_FEATURES + FOURIER_FEATURES,
}


def log_offset(col: Column | str, eps: float = LOG_EPS) -> Column:
    """``ln(x + eps)``; null when the argument is null or not above 0."""
    c = (F.col(col) if isinstance(col, str) else col) + eps
    return F.when(c > 0, F.log(c))


def temporal_split(series: DataFrame, keys: Sequence[str], test_size: int | str = 24) -> DataFrame:
    """``split`` is 'test' for the last ``test_size`` months, else 'train'.

    ``test_size`` is a number or the name of a per-series column. Adds the
    position ``t`` and length ``n`` used by later steps.
    """
    size = F.col(test_size) if isinstance(test_size, str) else F.lit(test_size)
    s = series if "t" in series.columns else with_position(series, keys)
    return s.withColumn("split", F.when(F.col("t") >= F.col("n") - size, "test").otherwise("train"))


def fourier_terms(t: Column | None = None, period: int = FOURIER_PERIOD,
                  order: int = FOURIER_ORDER) -> dict[str, Column]:
    """Linear counter and sine-cosine pairs of ``2*pi*k*t/period``."""
    t = F.col("t") if t is None else t
    terms = {"trend_1": (t + 1).cast("double")}
    for k in range(1, order + 1):
        angle = t * (2.0 * math.pi * k / period)
        terms[f"seasonal_{2 * k - 2}"] = F.sin(angle)
        terms[f"seasonal_{2 * k - 1}"] = F.cos(angle)
    return terms


def fourier_features(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the Fourier terms of each month's position."""
    s = series if "t" in series.columns else with_position(series, keys)
    return s.withColumns(fourier_terms())


def log_features(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Logs of the value and of the four imputed moving averages."""
    s = median_impute(series, keys)
    return s.withColumns({
        "value_log": log_offset("value"),
        "true_ma4_log": log_offset("true_ma4_f"),
        "trend_log": log_offset("trend_f"),
        "ma5_center_log": log_offset("ma5_center_f"),
        "ma4_center_log": log_offset("ma4_center_f"),
    })


def feature_table(series: DataFrame, keys: Sequence[str], test_size: int | str = 24) -> DataFrame:
    """All forecasting features with the split, computed over the whole series."""
    s = log_features(series, keys)
    s = temporal_split(s, keys, test_size)
    return s.withColumns(fourier_terms())


def feature_set(series: DataFrame, keys: Sequence[str], option: str = "option3",
                test_size: int = 24) -> DataFrame:
    """The feature columns of one option, with the split."""
    cols = FEATURE_OPTIONS[option]
    return feature_table(series, keys, test_size).select(*keys, "month", "split", *cols)


def align_blocks(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Two feature blocks side by side; a month missing from a block gives nulls."""
    return left.join(right, [*keys, "month"], "full")


def exp_inverse(col: Column | str) -> Column:
    """Back from log scale; the log offset is not subtracted."""
    return F.exp(F.col(col) if isinstance(col, str) else col)


def future_months(series: DataFrame, keys: Sequence[str], horizon: int = 24) -> DataFrame:
    """Steps 1..horizon after each series' last month."""
    last = series.groupBy(*keys).agg(F.max("month").alias("_last"))
    return last.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "_last") \
        .select(*keys, F.col("step").cast("int").alias("step"),
                F.add_months("_last", F.col("step")).alias("month"))


def linear_trend(split_series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Least-squares line ``intercept + slope * t`` through the training months."""
    train = split_series.where(F.col("split") == "train")
    return train.groupBy(*keys).agg(
        F.regr_slope("value", F.col("t").cast("double")).alias("slope"),
        F.regr_intercept("value", F.col("t").cast("double")).alias("intercept"))


def detrend(series: DataFrame, keys: Sequence[str], test_size: int | str = 24) -> DataFrame:
    """Value divided by the training-period line extended over all months."""
    s = temporal_split(series, keys, test_size)
    lines = linear_trend(s, keys)
    s = s.join(lines, list(keys), "left")
    line = F.col("intercept") + F.col("slope") * F.col("t")
    return s.withColumn("line", line).withColumn(
        "detrended", F.when(F.col("line") != 0, F.col("value") / F.col("line")))


def retrend(pred_detrended: Column | str, line: Column | str) -> Column:
    """Multiply a detrended prediction back by the line."""
    p = F.col(pred_detrended) if isinstance(pred_detrended, str) else pred_detrended
    li = F.col(line) if isinstance(line, str) else line
    return p * li


def round_display(col: Column | str, digits: int = 2) -> Column:
    """Round for display, halves to even on the scaled double."""
    return round_half_even(col, digits)


def last_year_prediction(split_series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Same-month-last-year stand-in prediction for the test months."""
    w = Window.partitionBy(*keys).orderBy("month")
    return split_series.withColumn("pred", F.when(F.col("split") == "test",
                                                  F.lag("value", 12).over(w)))
