"""Demand, request series and reports that follow the exports."""

from datetime import datetime
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from demandlens.functions.text import ATTRIBUTES
from demandlens.jobs import refresh, requests, series
from demandlens.jobs.streams import request_series_stream
from demandlens.session import work_folder
from demandlens.sources.line_log import LineLog

LINE = ("order_no string, line_no int, exported_at timestamp, customer_code long, due_date string, quantity string, "
        + ", ".join(f"{a} string" for a in ATTRIBUTES))


def line(order, month, quantity, due, model="A", customer=1, day=3):
    return (order, 1, datetime(2020, month, day), customer, due, quantity, model, "10", "4", None, None, None)


# Made-up exports of three months: lines move to another month, model or customer, are repeated, or come late.
EXPORTS = {
    1: [line("SO1", 1, "5", "2020/1/15"), line("SO2", 1, "2", "2020/1/15"), line("SO2", 1, "2", "2020/1/15"), line("SO3", 1, "4", "2020/2/1", "B")],
    2: [line("SO1", 2, "5", "2020/2/15"), line("SO3", 2, "9", "2020/2/1", "A"), line("SO4", 2, "NA", "2020/3/1")],
    3: [line("SO1", 3, "6", "2020/2/15"), line("SO1", 3, "7", "2020/2/15", day=5), line("SO2", 3, "2", "2020/1/15", customer=9999)],
}
LATE = [line("SO5", 1, "8", "2020/4/1", day=9), line("SO1", 1, "1", "2020/4/1", day=9)]
REQUESTS = [(1, "A"), (2, "B"), (3, None), (4, "nothing")]


@pytest.fixture
def tables(spark):
    """A folder with made-up requests, and a function that adds export rows as new files."""
    folder = work_folder(spark, "test_refresh", uuid4().hex)
    asked = [(i, "2020-1-1", "2020-6-30", model, None, None, None, None, None, 2, "option1", 5, None) for i, model in REQUESTS]
    spark.createDataFrame(asked, "request_id long, day1 string, day2 string, model string, contact string, connection string, voltage string, "
                          "capacity double, poles double, test_size int, feature_option string, bins int, prompt string") \
        .write.parquet(f"{folder}/requests.parquet")

    def add(rows):
        spark.createDataFrame(rows, LINE).coalesce(1).write.mode("append").parquet(f"{folder}/order_lines.parquet")

    return folder, add


def values(df):
    return {(r.request_id, r.month): r.value for r in df.collect()}


def changes_one_by_one(spark, exports):
    """Series after each export, computed anew, compared with those before it."""
    folder = work_folder(spark, "test_refresh_plain", uuid4().hex)
    rows, before, found = [], {}, {}
    valid = requests.rq.validate_requests(spark.createDataFrame(
        [(i, "2020-1-1", "2020-6-30", m, None, None, None, None, None, 2, "option1", 5) for i, m in REQUESTS],
        "request_id long, day1 string, day2 string, model string, contact string, connection string, voltage string, capacity double, poles double, "
        "test_size int, feature_option string, bins int"))
    for month, new in exports.items():
        rows += new
        spark.createDataFrame(rows, LINE).write.mode("overwrite").parquet(f"{folder}/order_lines.parquet")
        after = values(requests._series(spark, folder, valid))
        for request, _ in REQUESTS:
            moved = [v - before.get(k, 0) for k, v in after.items() if k[0] == request and v != before.get(k, 0)]
            if moved:
                found[request, month] = (len(moved), sum(moved))
        before = after
    return found


def report_files(spark, tables):
    # A folder per request in each report.
    found = {}
    for name in ("overview", "differences"):
        root = work_folder(spark, "changed_reports", tables, refresh.table_state(spark, tables, "requests"))
        table = spark.read.parquet(f"{root}/reports/{name}")
        for row in table.select("request_id", F.input_file_name().alias("file")).distinct().collect():
            found.setdefault(row.request_id, set()).add(row.file)
    return found


def test_exports_are_followed(spark, tables):
    folder, add = tables
    add(EXPORTS[1])
    add(EXPORTS[2])

    def changes():
        found = refresh.refresh_changed_reports(spark, folder).collect()
        return {(r.request_id, r.export_month.month): (r.changed_months, r.change) for r in found}

    want = changes_one_by_one(spark, EXPORTS)
    assert changes() == {k: v for k, v in want.items() if k[1] < 3}
    before = report_files(spark, folder)
    assert set(before) == {1, 2, 3, 4}
    add(EXPORTS[3])
    assert changes() == want == changes()
    after = report_files(spark, folder)
    assert {i for i in after if after[i] != before[i]} == {1, 3}

    # A late part of the first export counts too, but not its outdated version of SO1.
    add(LATE)
    assert changes() == want | {(i, 1): (want[i, 1][0] + 1, want[i, 1][1] + 8) for i in (1, 3)}
    got = refresh.incremental_demand_refresh(spark, folder)
    again = series.demand_by_model_capacity(spark, folder).select(*got.columns)
    assert got.count() == again.count() and got.exceptAll(again).count() == 0


def test_a_rerun_writes_nothing_and_a_stopped_run_is_redone(spark, tables):
    folder, add = tables
    exports = lambda: spark.read.parquet(f"{folder}/order_lines.parquet")
    log = LineLog(spark, work_folder(spark, "test_line_log", uuid4().hex))
    assert log.current() is None and log.exports() is None
    add(EXPORTS[1])
    assert (log.merge_files(exports()), log.merge_files(exports())) == (0, None)
    # Left by a run that stopped before it was complete.
    exports().withColumn("run", F.lit(1)).write.parquet(f"{log.root}/lines/run=1")
    assert log.runs() == [0] and log.current().count() == 3
    add(EXPORTS[2])
    assert log.merge_files(exports()) == 1
    assert {r.export_month.month: r.changed_lines for r in log.exports().collect()} == {1: 3, 2: 3}
    assert log.current(["quantity"]).columns == ["order_no", "line_no", "exported_at", "quantity"]


def test_request_stream_equals_the_batch_job(spark, tables):
    folder, add = tables
    root, valid = work_folder(spark, "test_request_stream", uuid4().hex), requests.valid_requests(spark, folder)
    schema = spark.createDataFrame([], LINE).schema
    # Newer exports first: older versions that come after them change nothing.
    for part in (EXPORTS[2], EXPORTS[1], LATE + EXPORTS[3]):
        add(part)
        got = values(request_series_stream(spark, f"{folder}/order_lines.parquet", schema, valid, root))
        assert got == values(requests.request_demand_series(spark, folder))
    assert sum(got.values()) > 0


def test_current_lines_are_read_without_merging_again(spark, tables):
    folder, add = tables
    log = LineLog(spark, work_folder(spark, "test_line_log", uuid4().hex))
    add(EXPORTS[1] + EXPORTS[2] + EXPORTS[3])
    log.merge_files(spark.read.parquet(f"{folder}/order_lines.parquet"))
    assert "Exchange" not in log.current()._jdf.queryExecution().executedPlan().toString()
    # Late rows: a new line, and an outdated version of a known one.
    add(LATE)
    log.merge_files(spark.read.parquet(f"{folder}/order_lines.parquet"))
    assert {r.order_no: r.quantity for r in log.current().collect()} == {"SO1": "7", "SO2": "2", "SO3": "9", "SO4": "NA", "SO5": "8"}


def test_days_that_no_request_tells_apart_are_one_period(spark):
    valid = spark.sql("SELECT DATE'2020-01-01' AS start_date, DATE'2020-02-10' AS end_date")
    lines = spark.sql("SELECT explode(sequence(DATE'2020-01-01', DATE'2020-03-31')) AS due_date UNION ALL SELECT NULL")
    periods = {str(r.due_date): r["count"] for r in requests.rq.by_period(lines, valid).groupBy("due_date").count().collect()}
    assert periods == {"2020-01-01": 31, "2020-02-01": 10, "2020-02-11": 19, "2020-03-01": 31, "None": 1}
