"""Streams give the batch result whatever the arrival order, exactly once."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import functions as F

from demandlens.jobs.streams import daily_demand_stream
from demandlens.session import work_folder
from demandlens.sources import uploads as up
from demandlens.streaming import demand
from demandlens.streaming.demand import DemandSink
from demandlens.streaming.uploads import run_upload_stream
from tests.test_uploads import HAND_WORKED, upload_frame

# Each test run streams into folders of its own.
RUN = uuid4().hex

ORDER_SCHEMA = ("order_no string, line_no int, exported_at timestamp, customer_code bigint, model string, "
                "capacity string, quantity string, due_date string")


def test_upload_header_after_data(spark):
    frame = upload_frame(spark, HAND_WORKED)
    src = work_folder(spark, "test_upload_stream_src", RUN)
    frame.where("row_no > 4").write.mode("overwrite").parquet(f"{src}/a")
    frame.where("row_no between 1 and 4").write.mode("overwrite").parquet(f"{src}/b")
    frame.where("row_no = 0").write.mode("overwrite").parquet(f"{src}/c")
    root = work_folder(spark, "test_upload_stream", RUN)
    got = run_upload_stream(spark, f"{src}/*", frame.schema, root)
    want = up.parse_uploads(frame)[0].select(*got.columns)
    assert got.count() == 9 and got.exceptAll(want).count() == 0
    again = run_upload_stream(spark, f"{src}/*", frame.schema, root)
    assert again.count() == 9


def test_demand_stream_revisions_and_copies(spark):
    # Made-up exports: a revision that moves a line to another model and day, a copy, and a late older version.
    batches = [
        [("SO1", 1, datetime(2020, 1, 1), 1, "A", "10", "\\5", "2020/1/15")],
        [("SO1", 1, datetime(2020, 2, 1), 1, "B", "10", "\\7", "2020/1/16"),
         ("SO2", 1, datetime(2020, 2, 1), 9999, "A", "10", "\\3", "2020/1/15")],
        [("SO1", 1, datetime(2020, 2, 1), 1, "B", "10", "\\7", "2020/1/16"),
         ("SO1", 1, datetime(2020, 1, 15), 1, "A", "10", "\\1", "2020/1/15"),
         ("SO3", 1, datetime(2020, 3, 1), None, "A", "10", None, "2020/1/15")],
    ]
    src = work_folder(spark, "test_demand_stream_src", RUN)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, ORDER_SCHEMA).write.mode("overwrite").parquet(f"{src}/{i}")
    root = work_folder(spark, "test_demand_stream", RUN)
    schema = spark.createDataFrame([], ORDER_SCHEMA).schema
    got = {(r["model"], str(r["due_date"])): r["value"]
           for r in daily_demand_stream(spark, f"{src}/*", schema, root).collect()}
    assert got == {("B", "2020-01-16"): 7.0, ("A", "2020-01-15"): 0.0}


def test_demand_stream_goes_on_with_new_exports(spark):
    # Made-up exports: the second one revises one line of the first and repeats the other.
    first = [("SO1", 1, datetime(2020, 1, 1), 1, "A", "10", "5", "2020/1/15"),
             ("SO2", 1, datetime(2020, 1, 1), 1, "A", "10", "2", "2020/1/15")]
    second = [("SO1", 1, datetime(2020, 2, 1), 1, "A", "10", "9", "2020/1/16"), first[1]]
    src, root = work_folder(spark, "test_new_exports_src", RUN), work_folder(spark, "test_new_exports", RUN)
    schema = spark.createDataFrame([], ORDER_SCHEMA).schema

    def demand():
        return {str(r["due_date"]): r["value"] for r in daily_demand_stream(spark, f"{src}/*", schema, root).collect()}

    spark.createDataFrame(first, ORDER_SCHEMA).coalesce(1).write.parquet(f"{src}/1")
    assert demand() == demand() == {"2020-01-15": 7.0}
    spark.createDataFrame(second, ORDER_SCHEMA).coalesce(1).write.parquet(f"{src}/2")
    assert demand() == {"2020-01-15": 2.0, "2020-01-16": 9.0}
    log = spark.read.parquet(f"{root}/table/lines")
    assert {r["batch"]: r["count"] for r in log.groupBy("batch").count().collect()} == {0: 2, 1: 1}


def test_replayed_batch_counts_once(spark):
    rows = spark.createDataFrame([("SO1", 1, datetime(2020, 1, 1), 1, "A", "10", "5", "2020/1/15")], ORDER_SCHEMA)
    sink = DemandSink(work_folder(spark, "test_replay", RUN), ["model"], "day", "2015-01-01", "2025-12-31")
    for batch_id in (0, 0, 1, 1):
        sink(rows, batch_id)
    assert [(r["value"], r["lines"]) for r in sink.totals(spark).collect()] == [(5.0, 1)]


def test_lines_are_compared_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(demand, "TASK_ROWS", 100)
    few = spark.newSession()
    # Two parts, neither joined nor broadcast, unless the stream asks for more.
    for setting, value in {"shuffle.partitions": 2, "adaptive.coalescePartitions.enabled": False, "autoBroadcastJoinThreshold": -1}.items():
        few.conf.set(f"spark.sql.{setting}", value)
    # Made-up lines: the second export revises every line of the first.
    lines = few.range(2000).selectExpr("concat('SO', id) order_no", "1 line_no", "timestamp'2020-01-01' exported_at", "1L customer_code",
                                       "'A' model", "'10' capacity", "'5' quantity", "'2020/1/15' due_date")
    revised = lines.withColumns({"exported_at": F.lit(datetime(2020, 2, 1)), "quantity": F.lit("7")})
    sink = DemandSink(work_folder(spark, "test_parts", RUN), ["model"], "day", "2015-01-01", "2025-12-31")
    for batch_id, batch in enumerate([lines, revised]):
        sink(batch, batch_id)
    sizes = spark.read.parquet(f"{sink.root}/lines").groupBy(F.input_file_name()).count()
    assert sizes.agg(F.max("count")).first()[0] <= 200
    assert few.conf.get("spark.sql.shuffle.partitions") == "2"
    assert [(r["value"], r["lines"]) for r in sink.totals(spark).collect()] == [(14000.0, 2000)]
