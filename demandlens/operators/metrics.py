"""Holdout accuracy: mean absolute error and mean absolute scaled error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Floor of the MASE scale, the machine epsilon of a double.
MASE_EPS = 2.220446049250313e-16


def holdout_scores(scored: DataFrame, keys: Sequence[str], pred_col: str = "pred") -> DataFrame:
    """MAE over test months and MASE scaled by the training months' lag-1 change.

    ``scored`` is a split series (``split`` column) with predictions on its
    test months. The scale averages ``|y[t] - y[t-1]|`` where both months are
    training months. MAE is null when any test prediction is null.
    """
    w = Window.partitionBy(*keys).orderBy("month")
    s = scored.withColumns({
        "_chg": F.abs(F.col("value") - F.lag("value", 1).over(w)),
        "_prev_split": F.lag("split", 1).over(w),
    })
    test = F.col("split") == "test"
    both_train = (F.col("split") == "train") & (F.col("_prev_split") == "train")
    err = F.abs(F.col("value") - F.col(pred_col))
    agg = s.groupBy(*keys).agg(
        F.avg(F.when(test, err)).alias("mae"),
        F.sum(F.when(test & F.col(pred_col).isNull(), 1).otherwise(0)).alias("_missing"),
        F.avg(F.when(both_train, F.col("_chg"))).alias("scale"))
    mae = F.when(F.col("_missing") == 0, F.col("mae"))
    return agg.select(*keys, mae.alias("mae"), "scale",
                      (mae / F.greatest(F.col("scale"), F.lit(MASE_EPS))).alias("mase"))
