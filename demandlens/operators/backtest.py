"""Backtests of forecasts at several cut-offs, and the choice of a method.

At a cut-off everything up to and including its month is known, and the months
after it are predicted. The simple methods need no fit per cut-off: running sums
over a series give its last value, its trend line and its month-on-month change
at every month, and each predicted month is joined with those of its cut-off.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.operators import models
from demandlens.operators.windows import series_window

# Simplest first: of equal errors the first one named wins.
METHODS = ["naive", "seasonal", "trend", "recursive"]


def cutoff_of(month: str, cutoffs: Sequence[date], horizon: int) -> Column:
    """The cut-offs after which a month is predicted, one row each."""
    return F.explode(F.filter(F.array(*[F.lit(c) for c in cutoffs]), lambda c: (
        F.col(month) > c) & (F.col(month) <= F.add_months(c, horizon))))


def known_at_cutoffs(series: DataFrame, keys: Sequence[str], cutoffs: Sequence[date]) -> DataFrame:
    """Per series and cut-off: position ``t0``, last value, mean absolute
    month-on-month change (``scale``) and least-squares line of the months up to it.

    ``series`` has one row per month, without gaps.
    """
    months = series_window(keys)
    so_far = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.row_number().over(months).cast("double")
    placed = series.withColumns({"t0": place, "_change": F.abs(F.col("value") - F.lag("value").over(months))})
    return placed.select(
        *keys, F.col("month").alias("cutoff"), "t0", F.col("value").alias("last"), F.avg("_change").over(so_far).alias("scale"),
        F.regr_slope("value", "t0").over(so_far).alias("slope"), F.regr_intercept("value", "t0").over(so_far).alias("intercept"),
    ).where(F.col("cutoff").isin(*cutoffs))


def simple_forecasts(series: DataFrame, keys: Sequence[str], cutoffs: Sequence[date], horizon: int) -> DataFrame:
    """Naive, seasonal and trend predictions of the ``horizon`` months after each
    cut-off, beside the actual ``value`` and the ``scale`` of the months before.

    Naive repeats the last known value, seasonal the latest known one of the same
    calendar month, trend extends the line.
    """
    known = known_at_cutoffs(series, keys, cutoffs)
    ahead = series.withColumn("cutoff", cutoff_of("month", cutoffs, horizon)).withColumn(
        "step", F.months_between("month", "cutoff").cast("int"))
    # One year back, or as many years as it takes to get behind the cut-off.
    back = ahead.withColumn("_year_ago", F.add_months("month", -12 * F.ceil(F.col("step") / 12).cast("int")))
    earlier = series.select(*keys, F.col("month").alias("_year_ago"), F.col("value").alias("seasonal"))
    return back.join(known, [*keys, "cutoff"]).join(earlier, [*keys, "_year_ago"], "left").select(
        *keys, "cutoff", "month", "value", "scale", F.col("last").alias("naive"), "seasonal",
        (F.col("intercept") + F.col("slope") * (F.col("t0") + F.col("step"))).alias("trend"))


def recursive_forecasts(series: DataFrame, keys: Sequence[str], cutoffs: Sequence[date], horizon: int) -> DataFrame:
    """Predictions of a pooled boosted-tree model of each cut-off, fitted on the
    months up to it, each prediction feeding the next."""
    placed = series.withColumn("t", F.row_number().over(series_window(keys)) - 1)

    def fit_and_predict(cutoff: date) -> DataFrame:
        known = placed.where(F.col("month") <= F.lit(cutoff)).withColumn("split", F.lit("train"))
        model = models.fit_gbt(models.lag_training_rows(known, keys))
        return models.recursive_forecast(model, models.lag_seeds(known, keys), keys, horizon).select(
            *keys, F.lit(cutoff).alias("cutoff"), "month", F.col("pred").alias("recursive"))

    return reduce(DataFrame.unionByName, models.side_by_side(series.sparkSession, [partial(fit_and_predict, cutoff) for cutoff in cutoffs]))


def backtest_errors(predicted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean absolute error of each method per series and cut-off, and the best one."""
    errors = [F.avg(F.abs(F.col("value") - F.col(m))).alias(f"{m}_mae") for m in METHODS]
    scored = predicted.groupBy(*keys, "cutoff").agg(F.first("scale").alias("scale"), *errors)
    return scored.withColumn("best", best_method())


def best_method() -> Column:
    """Name of the method with the smallest error, the first of equal ones."""
    least = F.least(*[f"{m}_mae" for m in METHODS])
    return F.coalesce(*[F.when(F.col(f"{m}_mae") == least, F.lit(m)) for m in METHODS])


def chosen_methods(errors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series the method with the lowest mean error over all cut-offs."""
    means = errors.groupBy(*keys).agg(*[F.avg(f"{m}_mae").alias(f"{m}_mae") for m in METHODS])
    return means.withColumn("method", best_method())
