"""Backtests against plain formulas, and without a look ahead."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlens.operators import backtest as bt
from demandlens.operators import models
from tests.series_fixtures import months, series, trend_plus_season

K = ["model"]
CUTOFFS = [date(2022, 12, 1), date(2023, 12, 1)]


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    """These tests look at what models see, not at how well they fit."""
    monkeypatch.setitem(models.GBT_PARAMS, "maxIter", 3)


def predictions(spark, values, horizon=12):
    frame = series(spark, values)
    simple = bt.simple_forecasts(frame, K, CUTOFFS, horizon)
    both = simple.join(bt.recursive_forecasts(frame, K, CUTOFFS, horizon), [*K, "cutoff", "month"])
    return {(r.cutoff, r.month): r for r in both.collect()}


def test_predictions_follow_their_formulas(spark):
    values = [v + (7 * t) % 5 for t, v in enumerate(trend_plus_season(60))]
    got = predictions(spark, values, 14)
    days = months(60)
    # The second cut-off has only a year of later months in the series.
    assert len(got) == 14 + 12
    for (cutoff, month), row in got.items():
        end, at = days.index(cutoff) + 1, days.index(month)
        known = values[:end]
        slope, intercept = np.polyfit(range(end), known, 1)
        assert row.naive == known[-1] and row.value == values[at]
        assert row.seasonal == [v for t, v in enumerate(known) if (at - t) % 12 == 0][-1]
        assert row.trend == pytest.approx(intercept + slope * at)
        assert row.scale == pytest.approx(np.abs(np.diff(known)).mean())
        assert np.isfinite(row.recursive)


def test_later_values_change_no_prediction(spark):
    values = trend_plus_season(60)
    before = predictions(spark, values)
    after = predictions(spark, values[:48] + [v + 500 for v in values[48:]])
    for key, row in before.items():
        assert row[4:] == after[key][4:] and row.value + (500 if key[0] == CUTOFFS[1] else 0) == after[key].value


def test_the_first_of_equal_errors_wins(spark):
    rows = [("a", 3.0, 2.0, 2.0, 2.5), ("b", 0.0, 0.0, 0.0, 0.0), ("c", 9.0, 8.0, 7.0, 1.0)]
    errors = spark.createDataFrame(rows, "model string, naive_mae double, seasonal_mae double, trend_mae double, recursive_mae double")
    assert {r.model: r.best for r in errors.withColumn("best", bt.best_method()).collect()} == {"a": "seasonal", "b": "naive", "c": "recursive"}
    # Over all cut-offs the mean decides: trend is best once here, seasonal on average.
    two = spark.createDataFrame([("a", 9.0, 2.0, 1.0, 9.0), ("a", 9.0, 2.0, 5.0, 9.0)], errors.schema)
    assert bt.chosen_methods(two, K).select("method").first()[0] == "seasonal"


def test_errors_are_means_over_the_predicted_months(spark):
    rows = [("a", CUTOFFS[0], 4.0, 10.0, 8.0, 10.0, 13.0, 9.0), ("a", CUTOFFS[0], 4.0, 10.0, 14.0, 10.0, 10.0, 10.0)]
    predicted = spark.createDataFrame(rows, "model string, cutoff date, scale double, value double, naive double, seasonal double, trend double, recursive double")
    assert tuple(bt.backtest_errors(predicted, K).first())[2:] == (4.0, 3.0, 0.0, 1.5, 0.5, "seasonal")
    assert bt.backtest_errors(predicted.where(F.lit(False)), K).count() == 0
