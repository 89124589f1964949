"""Jobs on analysis requests: validation, request series, coverage and the
four reports, plus the entry point that runs them all and can resume."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.functions.text import ATTRIBUTES
from demandlens.jobs.base import cleaned
from demandlens.operators.choice import best_forecasts
from demandlens.plans import reports as rp
from demandlens.plans import requests as rq
from demandlens.session import cut_lineage, path_exists, work_folder
from demandlens.sources.results import write_partitioned
from demandlens.sources.tables import read_table, table_state

REPORT_COLUMNS = ["request_id", "valid", "reason", "start_date", "end_date", "model", "capacity", "poles",
                  "contact", "connection", "voltage", "test_size", "feature_option", "bins"]


def checked_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Every request with its normalised fields and the first rule it fails."""
    return rq.validate_requests(read_table(spark, tables, "requests"))


def valid_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The requests that pass every rule."""
    return checked_requests(spark, tables).where("valid")


def _matched(spark: SparkSession, tables: str, valid: DataFrame) -> DataFrame:
    lines = cleaned(spark, tables, ["customer_code", "due_date", "quantity", *ATTRIBUTES])
    return rq.match_requests(rq.daily_line_groups(rq.by_period(lines, valid)), valid)


def _series(spark: SparkSession, tables: str, valid: DataFrame) -> DataFrame:
    return rq.request_series(_matched(spark, tables, valid), valid)


def _shared_series(spark: SparkSession, tables: str, valid: DataFrame) -> DataFrame:
    """Request series materialised once, for reports that read it several times."""
    return cut_lineage(_series(spark, tables, valid))


def validate_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Every request with its normalised fields; rejected ones are also written apart."""
    checked = checked_requests(spark, tables).select(*REPORT_COLUMNS)
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(work_folder(spark, "rejected_requests", tables))
    return checked


def series_label(spark: SparkSession, tables: str) -> DataFrame:
    """A display label per valid request from the selection values it sets."""
    return rq.series_label(valid_requests(spark, tables))


def request_demand_series(spark: SparkSession, tables: str) -> DataFrame:
    """The gap-free monthly series of every valid request over its own range."""
    return _series(spark, tables, valid_requests(spark, tables))


def request_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per valid request: matched lines split by why they do or do not count."""
    valid = valid_requests(spark, tables)
    matched = cut_lineage(_matched(spark, tables, valid))
    return rq.request_coverage(matched, valid, rq.request_series(matched, valid))


def overview_report(spark: SparkSession, tables: str) -> DataFrame:
    """Summary statistics per request; the series and histograms are written too."""
    valid = cut_lineage(valid_requests(spark, tables))
    series = _shared_series(spark, tables, valid)
    root = work_folder(spark, "overview_report", tables)
    series.write.mode("overwrite").parquet(f"{root}/series")
    rp.request_histograms(series, valid).write.mode("overwrite").parquet(f"{root}/histogram")
    return rp.overview(series)


def difference_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per request month: lag-1 and lag-12 differences and the seasonal decomposition."""
    valid = valid_requests(spark, tables)
    out = rp.differences(_shared_series(spark, tables, valid))
    path = work_folder(spark, "difference_report", tables)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _forecasts(series: DataFrame, valid: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The forecast parts with every model fitted once and its rows stored."""
    scored, future, ft = rp.forecast_parts(series, valid)
    return cut_lineage(scored), cut_lineage(future), ft


def forecast_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per-request holdout prediction and forecast; scores and chart rows are written too."""
    valid = cut_lineage(valid_requests(spark, tables))
    scored, future, ft = _forecasts(_shared_series(spark, tables, valid), valid)
    root = work_folder(spark, "forecast_report", tables)
    rp.forecast_scores(ft, scored).write.mode("overwrite").parquet(f"{root}/scores")
    rp.forecast_chart(ft, scored, future).write.mode("overwrite").parquet(f"{root}/chart")
    rp.forecast_table(scored, future).write.mode("overwrite").parquet(f"{root}/forecast")
    return spark.read.parquet(f"{root}/forecast")


def insight_report(spark: SparkSession, tables: str) -> DataFrame:
    """Commentary input text and trend direction per valid request with a question."""
    valid = valid_requests(spark, tables)
    out = rp.insight(_series(spark, tables, valid), valid)
    path = work_folder(spark, "insight_report", tables)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


REPORTS = ["rejected", "overview", "histogram", "differences", "forecast", "forecast_scores", "chart", "commentary"]


def report_writer(series: DataFrame, valid: DataFrame) -> Callable[[str], DataFrame]:
    """Builds any of the reports on valid requests; the models are fitted once."""
    forecasts = cache(lambda: _forecasts(series, valid))

    def report(name: str) -> DataFrame:
        match name:
            case "overview":
                return rp.overview(series)
            case "histogram":
                return rp.request_histograms(series, valid)
            case "differences":
                return rp.differences(series)
            case "commentary":
                return rp.insight(series, valid)
        scored, future, ft = forecasts()
        match name:
            case "forecast":
                return rp.forecast_table(scored, future)
            case "forecast_scores":
                return rp.forecast_scores(ft, scored)
            case "chart":
                return rp.forecast_chart(ft, scored, future)
        raise ValueError(f"no report {name}")

    return report


def run_requests(spark: SparkSession, tables: str, root: str) -> DataFrame:
    """Validate all requests and run every report for the valid ones.

    Each report covers all requests and has its own folder below ``root``. It
    is finished once Spark has marked its folder as complete, so a rerun after
    a stop leaves finished reports alone and writes only the others.
    """
    checked = checked_requests(spark, tables)
    missing = [name for name in REPORTS if not path_exists(spark, f"{root}/{name}/_SUCCESS")]
    if missing:
        valid = cut_lineage(checked.where("valid"))
        series = _shared_series(spark, tables, valid)
        report = report_writer(series, valid)
        for name in missing:
            table = checked.where(~F.col("valid")).select("request_id", "reason") if name == "rejected" else report(name)
            table.write.mode("overwrite").parquet(f"{root}/{name}")
    months = (F.year("end_date") - F.year("start_date")) * 12 + F.month("end_date") - F.month("start_date") + 1
    return checked.select(
        "request_id", F.when(F.col("valid"), "done").otherwise("rejected").alias("status"), "reason",
        F.when(F.col("valid"), months).cast("bigint").alias("n_months"))


def run_all_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Entry point over all requests; a rerun resumes instead of repeating work.

    New order lines or requests change the state of their tables, and with it
    the folder, so they get fresh reports.
    """
    state = table_state(spark, tables, "requests", "order_lines")
    return run_requests(spark, tables, work_folder(spark, "run_all_requests", tables, state))


def request_forecast_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Holdout MAE, scale and MASE of each valid request's forecast model.

    The holdout model sees ``value_log`` of the months it predicts, so these
    scores show fit quality, not forecast accuracy.
    """
    valid = cut_lineage(valid_requests(spark, tables))
    scored, _, ft = rp.forecast_parts(_shared_series(spark, tables, valid), valid)
    return rp.forecast_scores(ft, scored).select("request_id", "mae", "scale", "mase")


def request_forecast_chart(spark: SparkSession, tables: str) -> DataFrame:
    """Chart rows of each valid request: training, test, test prediction and forecast, unrounded."""
    valid = cut_lineage(valid_requests(spark, tables))
    scored, future, ft = rp.forecast_parts(_shared_series(spark, tables, valid), valid)
    return rp.forecast_chart(ft, scored, future)


def request_best_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Months after each valid request's series, by the method that predicted its
    held-out months best; one result folder per request."""
    valid = cut_lineage(valid_requests(spark, tables))
    series = _series(spark, tables, valid).join(valid.select("request_id", "test_size"), "request_id")
    return write_partitioned(best_forecasts(series, ["request_id"], "test_size"), work_folder(spark, "request_best_forecast", tables), ["request_id"])
