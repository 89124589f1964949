"""Forecast tables: aligning predictions, chart rows and the recursive
lag-mean baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.numbers import round_half_even


def forecast_table(scored: DataFrame, forecast: DataFrame, keys: Sequence[str],
                   pred_col: str = "pred", digits: int | None = 2) -> DataFrame:
    """Test months with value and prediction, then future months with the forecast.

    ``scored`` holds test rows (``month``, ``value``, ``pred_col``);
    ``forecast`` holds future rows (``month``, ``forecast``). The months are
    disjoint, so the two parts are a union, not a join.
    """
    def r(c):
        return round_half_even(c, digits) if digits is not None else F.col(c)

    test = scored.select(*keys, "month", r("value").alias("value"), r(pred_col).alias("pred_2"),
                         F.lit(None).cast("double").alias("forecast"))
    future = forecast.select(*keys, "month", F.lit(None).cast("double").alias("value"),
                             F.lit(None).cast("double").alias("pred_2"), r("forecast").alias("forecast"))
    return test.unionByName(future)


def relabel_forecast(scored: DataFrame, keys: Sequence[str], horizon: int | str,
                     pred_col: str = "pred") -> DataFrame:
    """Test predictions moved ``horizon`` months later, as the forecast rows."""
    h = F.col(horizon) if isinstance(horizon, str) else F.lit(horizon)
    return scored.select(*keys, F.add_months("month", h).alias("month"), F.col(pred_col).alias("forecast"))


def chart_rows(split_series: DataFrame, forecast: DataFrame, keys: Sequence[str],
               pred_col: str = "pred") -> DataFrame:
    """Long-form chart data: train, test, test prediction and forecast rows."""
    base = split_series.select(*keys, "month", F.col("split").alias("kind"), "value")
    pred = split_series.where(F.col("split") == "test").select(
        *keys, "month", F.lit("test_pred").alias("kind"), F.col(pred_col).alias("value"))
    fut = forecast.select(*keys, "month", F.lit("forecast").alias("kind"), F.col("forecast").alias("value"))
    return base.unionByName(pred).unionByName(fut)


def recursive_lag_mean(split_series: DataFrame, keys: Sequence[str], window: int = 12,
                       horizon: int = 24) -> DataFrame:
    """Each test month predicts the mean of the ``window`` previous values,
    earlier predictions standing in for the test months they cover.

    The last ``window`` training values of each series are collected in order
    (a fixed-size list), and the recursion runs as an array ``aggregate``
    inside the JVM, so no Python and no per-step job is involved.
    """
    train = split_series.where(F.col("split") == "train")
    newest = F.max("t").over(Window.partitionBy(*keys))
    last = train.withColumn("_age", newest - F.col("t")).where(F.col("_age") < window)
    seeds = last.groupBy(*keys).agg(
        F.max("month").alias("_last_month"),
        F.transform(F.sort_array(F.collect_list(F.struct("t", "value"))), lambda x: x["value"]).alias("_h"))

    def mean_of_last(acc):
        return F.aggregate(F.slice(acc, -window, window), F.lit(0.0), lambda s, x: s + x) / float(window)

    def step(acc, _):
        return F.concat(acc, F.array(mean_of_last(acc)))

    grown = seeds.withColumn("_all", F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), F.col("_h"), step))
    preds = grown.select(*keys, "_last_month", "_h",
                         F.posexplode(F.slice("_all", F.size("_h") + 1, horizon)).alias("_p", "pred"))
    ok = F.size("_h") == window
    return preds.select(*keys, F.add_months("_last_month", F.col("_p") + 1).alias("month"),
                        (F.col("_p") + 1).cast("int").alias("step"), F.when(ok, F.col("pred")).alias("pred"))
