"""Boosted-tree forecast jobs on the product demand series.

Pooled jobs fit one model across all series; ``fit_per_series`` fits one per
series. The holdout scores of ``holdout_forecast`` leak the target, because
``value_log`` is a feature; the recursive forecasts never see test values and
their scores measure real accuracy.
"""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.jobs.base import MODEL_KEYS, TEST_SIZE, model_series
from demandlens.operators import backtest as bt
from demandlens.operators import features as feat
from demandlens.operators import models
from demandlens.operators.metrics import holdout_scores
from demandlens.operators.windows import series_window
from demandlens.session import cut_lineage, work_folder

K = MODEL_KEYS
# Backtests predict the twelve months after each of these.
CUTOFFS = [date(year, 12, 1) for year in range(2019, 2025)]
LONG_TERM_FEATURES = ["true_ma4_log", "trend_log"]


def _feature_table(spark: SparkSession, tables: str) -> DataFrame:
    """Features of every model month, materialised once for fitting and scoring."""
    return cut_lineage(feat.feature_table(model_series(spark, tables), K, TEST_SIZE))


def _test(ft: DataFrame) -> DataFrame:
    return ft.where(F.col("split") == "test")


def _train(ft: DataFrame) -> DataFrame:
    return ft.where(F.col("split") == "train")


def holdout_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Pooled fit of the value on the moving-average logs; test-month predictions.

    Also writes the holdout MAE and MASE per model next to the predictions.
    """
    ft = _feature_table(spark, tables)
    asm, model = models.fit_pooled(_train(ft), feat.MA_FEATURES, "value")
    preds = models.predict_rows(asm, model, _test(ft).select(*K, "month", "value", *feat.MA_FEATURES),
                                 feat.MA_FEATURES, "pred_2")
    out = cut_lineage(preds.select(*K, "month", "value", "pred_2"))
    scored = ft.join(out.select(*K, "month", "pred_2"), [*K, "month"], "left")
    holdout_scores(scored, K, "pred_2").write.mode("overwrite").parquet(
        work_folder(spark, "holdout_scores", tables))
    return out


def detrended_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Pooled fit of the detrended value; predictions multiplied back by the line."""
    ft = feat.feature_table(model_series(spark, tables), K, TEST_SIZE)
    lines = feat.linear_trend(ft, K)
    ft = cut_lineage(ft.join(lines, K, "left").withColumn("line", F.col("intercept") + F.col("slope") * F.col("t"))
                     .withColumn("detrended", F.when(F.col("line") != 0, F.col("value") / F.col("line"))))
    asm, model = models.fit_pooled(_train(ft), feat.MA_FEATURES, "detrended")
    preds = models.predict_rows(asm, model, _test(ft).select(*K, "month", "value", "line", *feat.MA_FEATURES),
                                 feat.MA_FEATURES, "_p")
    pred = F.when(F.col("line") != 0, F.col("_p") * F.col("line"))
    return preds.select(*K, "month", "value", pred.alias("pred"))


def long_term_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Pooled fit of ``value_log`` on the other moving-average features.

    The test months' features are predicted in one batch and each result is
    reported, exponentiated, one horizon later. This relabels a test-period
    fit; it is not a recursion into the future.
    """
    ft = _feature_table(spark, tables)
    asm, model = models.fit_pooled(_train(ft), LONG_TERM_FEATURES, "value_log")
    test = _test(ft).select(*K, "month", "t", "n", *LONG_TERM_FEATURES)
    preds = models.predict_rows(asm, model, test, LONG_TERM_FEATURES, "_p")
    return preds.select(*K, F.add_months("month", TEST_SIZE).alias("month"),
                        (F.col("t") - (F.col("n") - TEST_SIZE) + 1).cast("int").alias("step"),
                        feat.exp_inverse("_p").alias("forecast"))


def _recursive(spark: SparkSession, split: DataFrame, value_col: str) -> DataFrame:
    train_rows = models.lag_training_rows(split, K, 12, value_col)
    model = models.fit_gbt(train_rows)
    return models.recursive_forecast(model, models.lag_seeds(split, K, 12, value_col), K, TEST_SIZE)


def recursive_forecast(spark: SparkSession, tables: str, series: DataFrame | None = None) -> DataFrame:
    """Pooled autoregressive forecast of the test months from twelve lags.

    ``series`` is the monthly series per model, if the caller has it already.
    """
    series = model_series(spark, tables) if series is None else series
    split = cut_lineage(feat.temporal_split(series, K, TEST_SIZE))
    preds = _recursive(spark, split, "value")
    return preds.join(split.select(*K, "month", "value"), [*K, "month"], "left") \
        .select(*K, "month", "step", "value", "pred")


def detrended_recursive_forecast(spark: SparkSession, tables: str, series: DataFrame | None = None) -> DataFrame:
    """The recursion on the series divided by its training line, multiplied back."""
    series = model_series(spark, tables) if series is None else series
    d = cut_lineage(feat.detrend(series, K, TEST_SIZE))
    preds = _recursive(spark, d, "detrended")
    gaps = d.where(F.col("split") == "train").groupBy(*K).agg(
        F.count(F.when(F.col("detrended").isNull(), 1)).alias("_gaps"))
    out = preds.join(d.select(*K, "month", "value", "line"), [*K, "month"], "left").join(gaps, K, "left")
    pred = F.when(F.col("_gaps") == 0, F.col("pred") * F.col("line"))
    return out.select(*K, "month", "step", "value", pred.alias("pred"))


def fit_per_series(spark: SparkSession, tables: str) -> DataFrame:
    """One boosted-tree model per model series, predicting its own test months."""
    ft = feat.feature_table(model_series(spark, tables), K, TEST_SIZE)
    preds = models.fit_per_group(ft, K, feat.MA_FEATURES, "value")
    return preds.join(ft.select(*K, "month", "value"), [*K, "month"]).select(*K, "month", "value", "pred")


def recursive_forecast_scores(spark: SparkSession, tables: str) -> DataFrame:
    """MAE and MASE of both recursive forecasts per model."""
    series = model_series(spark, tables)
    split = feat.temporal_split(series, K, TEST_SIZE)
    runs = {"recursive": recursive_forecast(spark, tables, series),
            "detrended_recursive": detrended_recursive_forecast(spark, tables, series)}
    parts = []
    for method, preds in runs.items():
        scored = split.join(preds.select(*K, "month", "pred"), [*K, "month"], "left")
        parts.append(holdout_scores(scored, K, "pred").withColumn("method", F.lit(method)))
    out = parts[0].unionByName(parts[1])
    return out.select(*K, "method", "scale", "mae", "mase")


def forecast_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Errors of four forecasting methods per model at six yearly cut-offs.

    Also writes, per model, the method with the lowest mean error.
    """
    series = model_series(spark, tables)
    simple = bt.simple_forecasts(series, K, CUTOFFS, 12)
    errors = cut_lineage(bt.backtest_errors(simple.join(bt.recursive_forecasts(series, K, CUTOFFS, 12), [*K, "cutoff", "month"], "left"), K))
    bt.chosen_methods(errors, K).write.mode("overwrite").parquet(work_folder(spark, "chosen_methods", tables))
    return errors


def forecast_accuracy_by_option(spark: SparkSession, tables: str) -> DataFrame:
    """Holdout and recursive errors per model for each of the three feature options.

    Every option has the log of the predicted value, so only the recursive
    errors, which need no option, measure accuracy.
    """
    series = model_series(spark, tables)
    ft = cut_lineage(feat.feature_table(series, K, TEST_SIZE))

    def holdout(option: str) -> DataFrame:
        columns = feat.FEATURE_OPTIONS[option]
        assembler, model = models.fit_pooled(_train(ft), columns, "value")
        preds = models.predict_rows(assembler, model, _test(ft).select(*K, "month", *columns), columns, "pred")
        scored = ft.select(*K, "month", "value", "split").join(preds.select(*K, "month", "pred"), [*K, "month"], "left")
        return holdout_scores(scored, K).select(*K, F.lit(option).alias("feature_option"), "scale", F.col("mae").alias("holdout_mae"), F.col("mase").alias("holdout_mase"))

    def recursive() -> DataFrame:
        scored = ft.select(*K, "month", "value", "split").join(recursive_forecast(spark, tables, series).select(*K, "month", "pred"), [*K, "month"], "left")
        return holdout_scores(scored, K).select(*K, F.col("mae").alias("recursive_mae"), F.col("mase").alias("recursive_mase"))

    recursive_scores, *options = models.side_by_side(spark, [recursive, *(partial(holdout, option) for option in feat.FEATURE_OPTIONS)])
    return reduce(DataFrame.unionByName, options).join(recursive_scores, K)


def future_demand_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """The 24 months after the data ends for every model and capacity pair.

    Every known month is a training month; predictions feed the next ones.
    """
    keys = ["model", "capacity"]
    known = model_series(spark, tables, keys).withColumns({"t": F.row_number().over(series_window(keys)) - 1, "split": F.lit("train")})
    model = models.fit_gbt(models.lag_training_rows(known, keys))
    path = work_folder(spark, "future_demand_forecast", tables)
    models.recursive_forecast(model, models.lag_seeds(known, keys), keys, TEST_SIZE).select(
        *keys, "month", "step", F.col("pred").alias("forecast")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
