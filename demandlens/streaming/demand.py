"""Demand tables maintained from a stream of order-line exports.

Each micro-batch adds two small tables under its batch id:

* ``lines``: the order lines it changed, each with what it contributes now
  (series key, period and quantity, or nothing when it does not count) and what
  it contributed before;
* ``updates``: the resulting change per series and period.

A line changes when the batch holds a newer version of it than any earlier
batch, so revisions move demand rather than adding it, copies and older
versions change nothing, and late rows always count. The demand table is the
sum of all updates. What a batch writes grows with the batch, never with the
lines seen so far, and all of it together stays below the size of the exports.

A batch replayed after a failure looks only at the batches before it and
overwrites its own folders, so restarts never double count. The stream
checkpoint records which files were consumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from demandlens.functions.dates import month_start, parse_export_date
from demandlens.functions.numbers import parse_whole
from demandlens.functions.text import fill_attribute
from demandlens.operators.lines import EXCLUDED_CUSTOMER, LINE_KEY
from demandlens.session import path_exists

CONTRIBUTION = ["version", "counts", "series", "period", "qty"]
# Rows, new and known, that one task compares on average at most.
TASK_ROWS = 1_000_000


def contribution_rows(lines: DataFrame, series_cols: Sequence[str], period: str,
                      start: str, end: str) -> DataFrame:
    """Per order-line row: version, whether it counts, and what it contributes.

    Values are cleaned exactly as in the batch jobs; the series key is one
    JSON text so the snapshots do not depend on the key columns.
    """
    due = parse_export_date("due_date")
    counts = (~F.col("customer_code").eqNullSafe(F.lit(EXCLUDED_CUSTOMER))
              & due.between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    period_col = month_start(due) if period == "month" else due
    return lines.select(
        *LINE_KEY, F.unix_micros(F.col("exported_at").cast("timestamp")).alias("version"),
        F.coalesce(counts, F.lit(False)).alias("counts"),
        F.to_json(F.array(*[fill_attribute(c) for c in series_cols])).alias("series"),
        period_col.alias("period"), F.coalesce(parse_whole("quantity").cast("double"), F.lit(0.0)).alias("qty"))


def latest_versions(rows: DataFrame) -> DataFrame:
    """The newest contribution row per order line (partial aggregate per task)."""
    latest = rows.groupBy(*LINE_KEY).agg(F.max_by(F.struct(*CONTRIBUTION), F.col("version")).alias("_v"))
    return latest.select(*LINE_KEY, *[F.col(f"_v.{c}").alias(c) for c in CONTRIBUTION])


def changed_lines(seen: DataFrame, new: DataFrame) -> DataFrame:
    """Lines of ``new`` with a newer version than any in ``seen``, and what
    they contributed before (``was``, null for a line not seen yet)."""
    known = latest_versions(seen.join(new.select(*LINE_KEY), LINE_KEY, "left_semi"))
    old = known.select(*LINE_KEY, F.struct(*CONTRIBUTION).alias("was"))
    return new.join(old, LINE_KEY, "left").where("was.version IS NULL OR version > was.version")


def demand_changes(changed: DataFrame) -> DataFrame:
    """Change of quantity (dq) and of counting lines (dn) per series and period."""
    added = changed.where("counts").select("series", "period", F.col("qty").alias("dq"), F.lit(1).alias("dn"))
    removed = changed.where("was.counts").select("was.series", "was.period", (-F.col("was.qty")).alias("dq"), F.lit(-1).alias("dn"))
    return added.unionByName(removed).groupBy("series", "period").agg(F.sum("dq").alias("dq"), F.sum("dn").alias("dn"))


class DemandSink:
    """``foreachBatch`` sink that logs changed lines and demand per batch id."""

    def __init__(self, root: str, series_cols: Sequence[str], period: str, start: str, end: str):
        self.root = root.rstrip("/")
        self.series_cols, self.period, self.start, self.end = list(series_cols), period, start, end

    def totals(self, spark: SparkSession) -> DataFrame | None:
        """Demand and counting lines per series and period; emptied ones drop."""
        path = f"{self.root}/updates"
        if not path_exists(spark, path):
            return None
        updates = spark.read.schema("series string, period date, dq double, dn long").parquet(path)
        return updates.groupBy("series", "period").agg(
            F.sum("dq").alias("value"), F.sum("dn").alias("lines")).where("lines != 0")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = contribution_rows(batch, self.series_cols, self.period, self.start, self.end)
        new = latest_versions(rows)
        log, own = f"{self.root}/lines", f"{self.root}/lines/batch={batch_id}"
        stored = StructType([*new.schema, StructField("was", StructType([new.schema[c] for c in CONTRIBUTION]))])
        if path_exists(spark, log):
            seen = spark.read.schema(StructType([*stored, StructField("batch", LongType())])).parquet(log)
            seen = seen.where(F.col("batch") < batch_id)
        else:
            seen = spark.createDataFrame([], stored)
        # The log grows with every batch, so each of a fixed number of parts would grow too.
        parts, usual = -(-(rows.count() + seen.count()) // TASK_ROWS), spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", max(parts, int(usual)))
        try:
            changed_lines(seen, new).write.mode("overwrite").parquet(own)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", usual)
        demand_changes(spark.read.schema(stored).parquet(own)).write.mode("overwrite").parquet(
            f"{self.root}/updates/batch={batch_id}")


def run_demand_stream(spark: SparkSession, source: str, schema, root: str, series_cols: Sequence[str],
                      period: str, start: str, end: str, files_per_trigger: int = 1) -> DataFrame:
    """Process every export file available under ``source`` and return the totals.

    Runs with an available-now trigger: pending files are processed in
    micro-batches of ``files_per_trigger`` files, then the query stops. The
    checkpoint lives in ``root``, so the next run starts after the last
    committed batch; ``updates/batch=<id>`` holds the periods each batch
    changed.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    sink = DemandSink(f"{root}/table", series_cols, period, start, end)
    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    totals = sink.totals(spark)
    if totals is None:
        cols = ", ".join(f"{c} string" for c in series_cols)
        return spark.createDataFrame([], f"{cols}, period date, value double, lines long")
    keys = F.from_json("series", "array<string>")
    return totals.select(*[keys[i].alias(c) for i, c in enumerate(series_cols)], "period", "value", "lines")
