"""Streaming and incremental demand jobs over a folder of export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.jobs.base import DEMAND_END, DEMAND_START
from demandlens.operators.series import calendar_spine, gap_fill
from demandlens.plans.requests import fill_request_months
from demandlens.session import cut_lineage
from demandlens.streaming.demand import run_demand_stream
from demandlens.streaming.requests import run_request_stream


def monthly_demand_stream(spark: SparkSession, exports: str, order_lines_schema, root: str,
                          keys=("model",), files_per_trigger: int = 1) -> DataFrame:
    """Gap-free monthly demand kept current from a stream of export files."""
    totals = run_demand_stream(spark, exports, order_lines_schema, root, list(keys), "month",
                               DEMAND_START, DEMAND_END, files_per_trigger)
    monthly = totals.select(*keys, F.col("period").alias("month"), "value")
    series_keys = totals.where(F.col("lines") > 0).select(*keys).distinct()
    return gap_fill(calendar_spine(series_keys, list(keys), DEMAND_START, DEMAND_END), monthly, list(keys))


def daily_demand_stream(spark: SparkSession, exports: str, order_lines_schema, root: str,
                        files_per_trigger: int = 1) -> DataFrame:
    """Daily demand per model and due date, kept current from export files."""
    totals = run_demand_stream(spark, exports, order_lines_schema, root, ["model"], "day",
                               DEMAND_START, DEMAND_END, files_per_trigger)
    return totals.where(F.col("lines") > 0).select("model", F.col("period").alias("due_date"), "value")


def request_series_stream(spark: SparkSession, exports: str, order_lines_schema, valid: DataFrame, root: str,
                          files_per_trigger: int = 1) -> DataFrame:
    """Monthly series of every valid request, kept current from export files."""
    valid = cut_lineage(valid)
    totals = run_request_stream(spark, exports, order_lines_schema, valid, root, files_per_trigger)
    return fill_request_months(totals, valid)
