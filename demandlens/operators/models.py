"""Boosted-tree forecasts.

Pooled models fit one MLlib ``GBTRegressor`` across all series, so training
is distributed over the cluster. Recursive forecasts keep one row per series
and run one batch prediction per step; the state is checkpointed every few
steps so the plan does not grow with the horizon. Per-series models train
one small learner inside each ``applyInPandas`` group, a group being one
short series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.operators.boosting import BoostedTrees
from demandlens.session import cut_lineage, ship_package

# Tree settings: squared loss, 100 trees, learning rate 0.07, at least 4 rows
# per leaf, seed 1. MLlib's squared-error gradient carries a factor of 2, so
# a step of 0.035 moves each tree by 0.07 of the residual. Depth 5 keeps every
# tree at 32 leaves or fewer, within the limit of 60.
GBT_PARAMS = dict(lossType="squared", maxIter=100, stepSize=0.035, maxDepth=5,
                  minInstancesPerNode=4, maxBins=255, seed=1)


def gbt(**overrides) -> GBTRegressor:
    """An MLlib boosted-tree regressor with the forecasting settings."""
    params = dict(GBT_PARAMS)
    params.update(overrides)
    return GBTRegressor(featuresCol="features", labelCol="label", predictionCol="prediction", **params)


def _complete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(cond)


# Training rows per partition handed to MLlib. Each boosting round runs a few
# jobs over every partition, so tiny inputs are packed into few partitions
# while large inputs keep one partition per this many rows.
ROWS_PER_TRAINING_PARTITION = 200_000


def sized_for_training(data: DataFrame) -> DataFrame:
    """Repartition training rows to match their count (one small count job)."""
    n = data.count()
    parts = max(1, -(-n // ROWS_PER_TRAINING_PARTITION))
    return data.repartition(parts)


def fit_gbt(data: DataFrame, **overrides):
    """Fit MLlib boosted trees on ``features``/``label`` rows."""
    return gbt(**overrides).fit(sized_for_training(data.select("features", "label")))


def side_by_side(spark: SparkSession, tasks: Sequence[Callable[[], DataFrame]]) -> list[DataFrame]:
    """Results of tasks that each fit a model. A fit is a long chain of small
    jobs, so several at once fill the cluster better than one after another."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]]


def fit_pooled(train: DataFrame, features: Sequence[str], label: str, **overrides):
    """One model over the training rows of all series (rows with nulls skipped)."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    data = assembler.transform(_complete(train, [*features, label])).withColumn("label", F.col(label))
    return assembler, fit_gbt(data, **overrides)


def predict_rows(assembler, model, rows: DataFrame, features: Sequence[str],
                 out: str = "prediction") -> DataFrame:
    """Predict every row.

    A missing feature (the log of a negative month) was never seen missing in
    training, so it is read as 0, as tree learners do for values without a
    learned missing direction.
    """
    filled = rows.select(F.struct("*").alias("_row"), *[F.coalesce(c, F.lit(0.0)).alias(c) for c in features])
    scored = model.transform(assembler.transform(filled))
    return scored.select("_row.*", F.col("prediction").alias(out))


def recursive_forecast(model, seeds: DataFrame, keys: Sequence[str], horizon: int,
                       window: int = 12, checkpoint_every: int = 6) -> DataFrame:
    """Roll a lag model forward ``horizon`` steps from each series' seed lags.

    ``seeds`` has one row per series with ``lags`` (the last ``window``
    training values, oldest first) and ``origin`` (the last training month).
    Each step predicts the next month from the lags, then drops the oldest
    lag and appends the prediction, so predictions never see actual test
    values. Series without a full set of lags predict null.
    """
    full = seeds.where(F.size("lags") == window)
    state = full.select(*keys, "origin", "lags", F.array().cast("array<double>").alias("preds"))
    for step in range(1, horizon + 1):
        scored = model.transform(state.withColumn("features", array_to_vector("lags")))
        state = scored.select(
            *keys, "origin",
            F.concat(F.slice("lags", 2, window - 1), F.array(F.col("prediction"))).alias("lags"),
            F.concat("preds", F.array(F.col("prediction"))).alias("preds"))
        if step % checkpoint_every == 0 and step < horizon:
            state = cut_lineage(state)
    short = seeds.where(F.size("lags") != window).select(
        *keys, "origin", F.array_repeat(F.lit(None).cast("double"), horizon).alias("preds"))
    done = state.select(*keys, "origin", "preds").unionByName(short)
    return done.select(*keys, "origin", F.posexplode("preds").alias("_i", "pred")).select(
        *keys, F.add_months("origin", F.col("_i") + 1).alias("month"),
        (F.col("_i") + 1).cast("int").alias("step"), "pred")


def lag_training_rows(split_series: DataFrame, keys: Sequence[str], window: int = 12,
                      value_col: str = "value") -> DataFrame:
    """Lag-matrix rows (``lags``, ``label``) whose target month is a training month."""
    w = Window.partitionBy(*keys).orderBy("month")
    lags = F.array(*[F.lag(value_col, k).over(w) for k in range(window, 0, -1)])
    s = split_series.withColumn("lags", lags)
    rows = s.where((F.col("t") >= window) & (F.col("split") == "train"))
    ok = F.aggregate("lags", F.lit(True), lambda acc, x: acc & x.isNotNull()) & F.col(value_col).isNotNull()
    return rows.where(ok).select(*keys, "month", array_to_vector("lags").alias("features"),
                                 F.col(value_col).alias("label"))


def lag_seeds(split_series: DataFrame, keys: Sequence[str], window: int = 12,
              value_col: str = "value") -> DataFrame:
    """Per series: the last ``window`` training values (oldest first) and the
    last training month. A null among them makes the series' lags null."""
    train = split_series.where(F.col("split") == "train")
    newest = F.max("t").over(Window.partitionBy(*keys))
    recent = train.withColumn("_age", newest - F.col("t")).where(F.col("_age") < window)
    seeds = recent.groupBy(*keys).agg(
        F.max("month").alias("origin"),
        F.transform(F.sort_array(F.collect_list(F.struct("t", F.col(value_col).alias("v")))),
                    lambda e: e["v"]).alias("lags"),
    )
    # A null value stays in place inside its struct and is caught here.
    has_null = F.exists("lags", lambda x: x.isNull())
    return seeds.select(*keys, "origin", F.when(~has_null, F.col("lags"))
                        .otherwise(F.array().cast("array<double>")).alias("lags"))


def fit_per_group(rows: DataFrame, keys: Sequence[str],
                  features: Sequence[str] | None, label: str, predict_split: str = "test",
                  option_col: str | None = None, option_features: dict[str, list[str]] | None = None,
                  min_months: int = 0, transform: str | None = None) -> DataFrame:
    """Train one boosted-tree learner per group and predict its own rows.

    ``rows`` holds split series rows (``split`` and ``t`` columns). Each group
    trains on its training rows with complete features and label and predicts
    its ``predict_split`` rows, reading a missing feature as 0. With
    ``option_col``, each group picks its feature list from ``option_features``.
    ``transform='exp'`` returns ``exp`` of the prediction. Groups shorter than
    ``min_months`` predict null.
    """
    all_features = sorted({c for v in (option_features or {}).values() for c in v} | set(features or []))
    cols = [*keys, "month", "split", "n", *all_features, label] + ([option_col] if option_col else [])
    cols = list(dict.fromkeys(cols))
    key_fields = [rows.schema[k] for k in keys]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields) + ", month date, pred double"

    def fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
        feats = option_features[pdf[option_col].iloc[0]] if option_col else list(features)
        target = pdf[pdf["split"] == predict_split]
        out = target[[*keys, "month"]].copy()
        out["pred"] = np.nan
        if len(pdf) < min_months or len(target) == 0:
            return out
        x = pdf[feats].to_numpy(dtype=float)
        y = pdf[label].to_numpy(dtype=float)
        train = (pdf["split"] == "train").to_numpy() & np.isfinite(x).all(axis=1) & np.isfinite(y)
        if train.sum() == 0:
            return out
        model = BoostedTrees().fit(x[train], y[train])
        tx = np.nan_to_num(target[feats].to_numpy(dtype=float), nan=0.0)
        pred = model.predict(tx)
        out["pred"] = np.exp(pred) if transform == "exp" else pred
        return out

    # Fitting is CPU work per group on little data. A fixed hash partitioning
    # keeps AQE from merging the small shuffle into one task, so groups train
    # in parallel; the grouping below reuses it without another exchange.
    ship_package(rows.sparkSession)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.select(*cols).repartition(parts, *keys).groupBy(*keys).applyInPandas(fit_one, schema)
