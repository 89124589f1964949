"""Tables and reports that follow the exports.

Both jobs merge new exports into the maintained order lines first. Then they read
only what changed since their own last run, so that a new export costs as much as
it changes. Each keeps one folder per run, named by the last run of the line log
that it includes; a stopped run leaves no complete folder and is redone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.functions.text import ATTRIBUTES
from demandlens.jobs.base import DEMAND_END, DEMAND_START
from demandlens.jobs.lines import maintained_lines
from demandlens.jobs.requests import REPORTS, report_writer, valid_requests
from demandlens.operators.lines import clean_lines, counting_lines, typed_changes
from demandlens.operators.series import dense_series, month_sequence
from demandlens.plans import requests as rq
from demandlens.session import cut_lineage, work_folder
from demandlens.sources.line_log import LineLog, parts_done, signed_lines
from demandlens.sources.tables import table_state
from demandlens.streaming.requests import store_changes


def refresh_demand(log: LineLog, root: str, keys: Sequence[str]) -> DataFrame:
    """Bring a gap-free monthly demand table per ``keys`` up to date and return it.

    ``root/updates`` has the change that each run made per series, export month
    and month, ``root/demand`` the table, which is replaced in place.
    """
    spark, updates = log.spark, f"{root}/updates"
    done = parts_done(spark, updates)
    changes = log.changes(after=done[-1] if done else -1)
    if changes is not None:
        counted = counting_lines(typed_changes(signed_lines(changes), ["export_month"]), DEMAND_START, DEMAND_END)
        done.append(log.runs()[-1])
        counted.groupBy(*keys, "export_month", "month").agg(F.sum("quantity").cast("double").alias("value"), F.sum("sign").alias("lines")) \
            .write.mode("overwrite").parquet(f"{updates}/through={done[-1]}")
    summed = spark.read.parquet(*(f"{updates}/through={run}" for run in done)).groupBy(*keys, "month").agg(
        F.sum("value").alias("value"), F.sum("lines").alias("lines")).where("lines > 0")
    dense_series(summed, keys, "month", month_sequence(DEMAND_START, DEMAND_END)).write.mode("overwrite").parquet(f"{root}/demand")
    return spark.read.parquet(f"{root}/demand")


def incremental_demand_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly demand per model and capacity, brought up to date with new exports."""
    return refresh_demand(maintained_lines(spark, tables), work_folder(spark, "refreshed_demand", tables), ["model", "capacity"])


def request_changes(log: LineLog, valid: DataFrame, root: str) -> DataFrame:
    """Change of every request's monthly values by export month, one part per
    run (column ``through``); only new runs of the log are matched."""
    spark, folder = log.spark, f"{root}/changes"
    done = store_changes(log, valid, folder, by=["export_month"])
    return spark.read.option("basePath", folder).parquet(*(f"{folder}/through={run}" for run in done))


def renew_reports(log: LineLog, valid: DataFrame, root: str) -> None:
    """Write all reports of these requests anew, from the maintained lines.

    A report has a folder per request, so those of other requests stay as they are.
    """
    lines = clean_lines(log.current(["customer_code", "due_date", "quantity", *ATTRIBUTES]))
    series = cut_lineage(rq.request_series(rq.match_requests(rq.daily_line_groups(rq.by_period(lines, valid)), valid), valid))
    report = report_writer(series, valid)
    for name in REPORTS:
        if name != "rejected":
            (report(name).repartition("request_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("request_id").parquet(f"{root}/{name}"))


def refresh_reports(log: LineLog, valid: DataFrame, root: str) -> DataFrame:
    """Renew the reports of requests whose series new exports changed.

    Returns what each export changed: request_id, export_month, changed_months
    and the summed change, for exports that changed a month of the request's
    series. Reports are below ``root/reports``. ``root/renewed`` lists the runs
    whose changes they include, so a stop before that renews them again.
    """
    spark = log.spark
    changes = request_changes(log, valid, root)
    renewed = parts_done(spark, f"{root}/renewed")
    changed = changes.where(F.col("through") > (renewed[-1] if renewed else -1)).select("request_id").distinct()
    latest = parts_done(spark, f"{root}/changes")[-1]
    if latest not in renewed:
        # Requests that match no line have no changes but need their first reports.
        due = cut_lineage(valid.join(changed, "request_id", "left_semi") if renewed else valid)
        if not due.isEmpty():
            renew_reports(log, due, f"{root}/reports")
        due.select("request_id").write.mode("overwrite").parquet(f"{root}/renewed/through={latest}")
    per_month = changes.groupBy("request_id", "export_month", "month").agg(F.sum("change").alias("change")).where("change != 0")
    return per_month.groupBy("request_id", "export_month").agg(F.count("*").alias("changed_months"), F.sum("change").alias("change"))


def refresh_changed_reports(spark: SparkSession, tables: str) -> DataFrame:
    """What each export changed in the requests' series, after renewing the
    reports of changed requests. New or edited requests start afresh."""
    root = work_folder(spark, "changed_reports", tables, table_state(spark, tables, "requests"))
    return refresh_reports(maintained_lines(spark, tables), cut_lineage(valid_requests(spark, tables)), root)
