"""Statistics, features, metrics and stand-in forecasts on built series."""

import math

import pytest
from pyspark.sql import functions as F

from demandlens.operators import features as feat
from demandlens.operators import forecast as fc
from demandlens.operators import reports as rep
from demandlens.operators import stats
from demandlens.operators.metrics import holdout_scores
from tests.series_fixtures import series

K = ["model"]


def test_histogram_counts(spark):
    h = stats.histogram(series(spark, [0, 1, 2, 9, 10]), K, bins=5).orderBy("bin").collect()
    assert [r["count"] for r in h] == [2, 1, 0, 0, 2]
    assert h[0]["lower"] == 0.0 and h[-1]["upper"] == 10.0


def test_constant_series(spark):
    s = series(spark, [7] * 48)
    h = stats.histogram(s, K, bins=30).collect()
    assert sum(r["count"] for r in h) == 48 and sum(1 for r in h if r["count"]) == 1
    assert rep.trend_direction(s, K).first()["direction"] == "flat"
    split = feat.temporal_split(s, K, 24)
    assert feat.linear_trend(split, K).first()["slope"] == pytest.approx(0.0, abs=1e-12)


def test_zero_series_logs_and_detrend(spark):
    s = series(spark, [0] * 48)
    logs = feat.log_features(s, K).collect()
    assert all(r["value_log"] == pytest.approx(math.log(1e-9)) for r in logs)
    assert all(r["detrended"] is None for r in feat.detrend(s, K, 24).collect())


def test_metrics_example(spark):
    s = series(spark, [10, 12, 16, 20, 18])
    split = feat.temporal_split(s, K, 2).withColumn(
        "pred", F.when(F.col("t") == 3, 17.0).when(F.col("t") == 4, 21.0))
    r = holdout_scores(split, K).first()
    assert r["mae"] == pytest.approx(3.0) and r["scale"] == pytest.approx(3.0) and r["mase"] == pytest.approx(1.0)


def test_describe_quartiles(spark):
    r = stats.describe_series(series(spark, [1, 2, 3, 4]), K).first()
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 3.25)
    assert r["std"] == pytest.approx(1.2909944487358056)


def test_fourier_terms(spark):
    rows = feat.fourier_features(series(spark, [1] * 30), K).orderBy("month").collect()
    assert rows[0]["trend_1"] == 1.0 and rows[0]["seasonal_1"] == 1.0
    assert rows[6]["seasonal_0"] == pytest.approx(1.0)
    assert rows[12]["seasonal_1"] == pytest.approx(-1.0)


def test_future_months(spark):
    f = feat.future_months(series(spark, [1] * 5), K, 3).orderBy("step").collect()
    assert [str(r["month"]) for r in f] == ["2020-06-01", "2020-07-01", "2020-08-01"]


def brute_lag_mean(train, horizon=24, window=12):
    h = list(train)
    for _ in range(horizon):
        h.append(sum(h[-window:]) / window)
    return h[len(train):]


def test_recursive_lag_mean_matches_brute_force(spark):
    values = [3, 0, 7, 12, 5, 5, 9, 1, 0, 4, 6, 8, 2, 11, 13, 0, 7, 7, 1, 2, 30, 4, 4, 5] + [99] * 24
    split = feat.temporal_split(series(spark, values), K, 24)
    got = [r["pred"] for r in fc.recursive_lag_mean(split, K).orderBy("step").collect()]
    assert got == pytest.approx(brute_lag_mean(values[:24]))


def test_prompt_text(spark):
    r = rep.series_prompt(series(spark, [1234, -3]), K, "Q?").first()
    assert r["prompt_text"] == "Q?\n\ndate value\n2020-01 1234.0\n2020-02 -3.0"


def test_yearly_trend_and_profile(spark):
    s = series(spark, [1] * 12 + [2] * 12)
    y = rep.yearly_trend(s, K).orderBy("year").collect()
    assert y[0]["yoy"] is None and y[1]["yoy"] == pytest.approx(1.0)
    p = rep.monthly_profile(s, K).where("month_of_year = 1").first()
    assert p["mean"] == 1.5 and p["ratio"] == pytest.approx(1.0)
