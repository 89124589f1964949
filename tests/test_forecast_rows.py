"""Predictions keep every row, and the forecast report writes all its parts."""

from pyspark.sql import functions as F

from demandlens.jobs import requests
from demandlens.operators.models import fit_pooled, predict_rows
from demandlens.session import work_folder


def test_predictions_keep_rows_with_nulls(spark):
    rows = spark.range(10).select(F.when(F.col("id") != 3, F.col("id")).alias("name"), F.when(F.col("id") != 4, F.col("id").cast("double")).alias("x"),
                                  (F.col("id") * 2.0).alias("y"))
    assembler, model = fit_pooled(rows, ["x"], "y", maxIter=2)
    got = predict_rows(assembler, model, rows, ["x"])
    assert got.count() == 10 and got.filter("x IS NULL").count() == 1 and got.columns == ["name", "x", "y", "prediction"]


def test_forecast_report_scores_equal_the_models_scores(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    assert requests.forecast_report(spark, tables).count() > 0
    root = work_folder(spark, "forecast_report", tables)
    assert spark.read.parquet(f"{root}/chart").count() > 0
    scores = {r.request_id: r.mae for r in spark.read.parquet(f"{root}/scores").collect()}
    want = {r.request_id: r.mae for r in requests.request_forecast_scores(spark, tables).collect()}
    assert scores.keys() == want.keys() and all(abs((scores[i] or 0) - (want[i] or 0)) < 1e-9 for i in want)
