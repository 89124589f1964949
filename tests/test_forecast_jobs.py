"""Rows, months and values of the pooled forecast jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from demandlens.jobs import forecast, requests
from demandlens.jobs.base import model_series
from demandlens.operators import models
from demandlens.session import cut_lineage, work_folder

LAST_YEARS = [date(2024 + i // 12, i % 12 + 1, 1) for i in range(24)]
NEXT_YEARS = [date(2026 + i // 12, i % 12 + 1, 1) for i in range(24)]


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    """These tests look at rows, not at how well the models fit."""
    monkeypatch.setitem(models.GBT_PARAMS, "maxIter", 3)


@pytest.fixture(scope="module")
def demand(spark, data_dir):
    return cut_lineage(model_series(spark, str(data_dir / "sf0.001")))


def months_per_model(rows):
    found = {}
    for row in rows:
        found.setdefault(row.model, []).append(row.month)
    return {model: sorted(days) for model, days in found.items()}


@pytest.mark.parametrize("job, column, days", [
    ("holdout_forecast", "pred_2", LAST_YEARS), ("detrended_forecast", "pred", LAST_YEARS), ("long_term_forecast", "forecast", NEXT_YEARS),
    ("recursive_forecast", "pred", LAST_YEARS), ("detrended_recursive_forecast", "pred", LAST_YEARS)])
def test_every_model_has_its_months(spark, data_dir, demand, job, column, days):
    got = getattr(forecast, job)(spark, str(data_dir / "sf0.001"))
    rows = got.collect()
    assert months_per_model(rows) == {r.model: days for r in demand.select("model").distinct().collect()}
    if job in ("holdout_forecast", "recursive_forecast", "long_term_forecast"):
        assert all(row[column] is not None and abs(row[column]) < float("inf") for row in rows)
    if "value" in got.columns:
        assert got.join(demand, ["model", "month", "value"]).count() == len(rows)


@pytest.mark.parametrize("job", ["recursive_forecast", "detrended_recursive_forecast"])
def test_test_months_change_no_prediction(spark, data_dir, demand, job):
    changed = demand.withColumn("value", F.when(F.col("month") >= LAST_YEARS[0], F.col("value") * 3 + 50).otherwise(F.col("value")))
    one, other = (getattr(forecast, job)(spark, str(data_dir), series).select("model", "month", "pred") for series in (demand, changed))
    assert sorted(one.collect(), key=str) == sorted(other.collect(), key=str)


def test_backtest_chooses_a_method_per_model(spark, data_dir, demand):
    tables = str(data_dir / "sf0.001")
    errors = forecast.forecast_backtest(spark, tables)
    models_found = demand.select("model").distinct().count()
    assert errors.count() == 6 * models_found and errors.where("recursive_mae IS NULL OR best IS NULL").count() == 0
    assert spark.read.parquet(work_folder(spark, "chosen_methods", tables)).count() == models_found


def test_accuracy_by_option(spark, data_dir, demand):
    tables = str(data_dir / "sf0.001")
    rows = forecast.forecast_accuracy_by_option(spark, tables).collect()
    assert len(rows) == 3 * demand.select("model").distinct().count()
    assert len({(r.model, r.recursive_mae) for r in rows}) == len(rows) / 3
    forecast.holdout_forecast(spark, tables)
    written = {r.model: r.mae for r in spark.read.parquet(work_folder(spark, "holdout_scores", tables)).collect()}
    assert {r.model: r.holdout_mae for r in rows if r.feature_option == "option1"} == pytest.approx(written)


def test_the_future_of_every_pair(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    rows = forecast.future_demand_forecast(spark, tables).collect()
    pairs = model_series(spark, tables, ["model", "capacity"]).select("model", "capacity").distinct().count()
    assert len(rows) == 24 * pairs and {(r.step, r.month) for r in rows} == set(enumerate(NEXT_YEARS, 1))
    assert all(abs(r.forecast) < float("inf") for r in rows)


def test_request_charts_hold_the_series(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    chart = cut_lineage(requests.request_forecast_chart(spark, tables))
    series = requests.request_demand_series(spark, tables)
    known = chart.where("kind IN ('train', 'test')").select("request_id", "month", "value")
    assert known.count() == series.count() and known.exceptAll(series.select(*known.columns)).count() == 0
    parts = {(r.request_id, r.kind): r["count"] for r in chart.groupBy("request_id", "kind").count().collect()}
    for request in requests.valid_requests(spark, tables).collect():
        assert {parts[request.request_id, kind] for kind in ("test", "test_pred", "forecast")} == {request.test_size}
