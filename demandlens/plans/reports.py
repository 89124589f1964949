"""Reports of analysis requests: overview, differences, forecast, commentary.

Every report is keyed by ``request_id`` and built from the request series, so
all requests run in one job per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.numbers import round_half_even
from demandlens.operators import features as feat
from demandlens.operators import models
from demandlens.operators import reports as rep
from demandlens.operators import stats
from demandlens.operators import windows as win
from demandlens.operators.forecast import chart_rows
from demandlens.operators.metrics import holdout_scores

R = ["request_id"]
# A series needs 13 months for its 2x12 trend, and so for the trend median.
MIN_FORECAST_MONTHS = 13


def overview(series: DataFrame) -> DataFrame:
    """Summary statistics of each request's series."""
    return stats.describe_series(series, R)


def request_histograms(series: DataFrame, valid: DataFrame) -> DataFrame:
    """Histogram of each request's series with the request's own bin count."""
    with_bins = series.join(valid.select("request_id", "bins"), "request_id")
    return stats.histogram(with_bins, R, bins="bins")


def differences(series: DataFrame) -> DataFrame:
    """Lag-1 and lag-12 differences and the additive decomposition."""
    d = win.difference(win.difference(series, R, 1, "diff1"), R, 12, "diff12")
    dec = win.seasonal_decompose(series, R).select(*R, "month", "trend", "seasonal", "resid")
    return d.join(dec, [*R, "month"]).select(*R, "month", "value", "diff1", "diff12", "trend", "seasonal", "resid")


LONG_TERM_OPTION_FEATURES = {k: [c for c in v if c != "value_log"] for k, v in feat.FEATURE_OPTIONS.items()}


def forecast_parts(series: DataFrame, valid: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Holdout predictions, relabelled forecast rows and the split series.

    One model per request: the holdout model fits the value on the request's
    feature option; the long-term model fits ``value_log`` on the option's
    other features and is read back with ``exp`` one horizon later.
    """
    opts = valid.select("request_id", "test_size", "feature_option")
    ft = feat.feature_table(series.join(opts, "request_id"), R, "test_size")
    holdout = models.fit_per_group(ft, R, None, "value", option_col="feature_option",
                                   option_features=feat.FEATURE_OPTIONS, min_months=MIN_FORECAST_MONTHS)
    longer = models.fit_per_group(ft, R, None, "value_log", option_col="feature_option",
                                  option_features=LONG_TERM_OPTION_FEATURES, min_months=MIN_FORECAST_MONTHS,
                                  transform="exp")
    test = ft.where(F.col("split") == "test").select(*R, "month", "value", "test_size")
    scored = test.join(holdout.withColumnRenamed("pred", "pred_2"), [*R, "month"], "left")
    future = longer.join(opts, "request_id").select(
        *R, F.add_months("month", F.col("test_size")).alias("month"), F.col("pred").alias("forecast"))
    return scored, future, ft


def forecast_table(scored: DataFrame, future: DataFrame) -> DataFrame:
    """Test rows with value and prediction, then forecast rows, all rounded to 2 places."""
    test = scored.select(*R, "month", round_half_even("value").alias("value"),
                         round_half_even("pred_2").alias("pred_2"), F.lit(None).cast("double").alias("forecast"))
    ahead = future.select(*R, "month", F.lit(None).cast("double").alias("value"),
                          F.lit(None).cast("double").alias("pred_2"), round_half_even("forecast").alias("forecast"))
    return test.unionByName(ahead)


def forecast_scores(ft: DataFrame, scored: DataFrame) -> DataFrame:
    """Holdout MAE, scale and MASE per request."""
    s = ft.select(*R, "month", "split", "value").join(scored.select(*R, "month", "pred_2"), [*R, "month"], "left")
    return holdout_scores(s, R, "pred_2")


def forecast_chart(ft: DataFrame, scored: DataFrame, future: DataFrame) -> DataFrame:
    """Chart rows per request: train, test, test prediction and forecast."""
    s = ft.select(*R, "month", "split", "value").join(scored.select(*R, "month", "pred_2"), [*R, "month"], "left")
    return chart_rows(s, future, R, "pred_2")


def insight(series: DataFrame, valid: DataFrame) -> DataFrame:
    """Commentary input per request with a question, and the trend direction."""
    asked = valid.where(F.col("prompt").isNotNull()).select("request_id", "prompt")
    table = rep.series_table_text(series.join(asked.select("request_id"), "request_id"), R)
    direction = rep.trend_direction(series, R).select("request_id", "direction")
    return (asked.join(table, "request_id").join(direction, "request_id")
            .select("request_id", F.concat(F.col("prompt"), F.lit("\n\n"), F.col("table_text")).alias("prompt_text"),
                    "direction"))
