"""Uploaded CSV lines parsed as they arrive.

A file's header row may arrive after its data rows. Each micro-batch adds its
header lines to the known headers and its data lines to the rows still
waiting for a header; every waiting row whose header is now known is parsed,
written to the batch's output (or to the rejects side output), and leaves
the waiting set. Known headers and waiting rows are snapshots kept under the
batch id, so a replayed batch recomputes the same output and each data row is
written exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.session import enable_job_settings, path_exists
from demandlens.sources import uploads as up

STREAM_COLUMNS = ["upload_id", "row_no", "customer_code", "due_date", "model", "capacity", "quantity",
                  "unit_price"]


class UploadSink:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._done: list[int] | None = None

    def committed(self, spark: SparkSession) -> list[int]:
        """Committed batch ids; read from storage once, then kept up to date."""
        if self._done is None:
            path = f"{self.root}/commits"
            self._done = [] if not path_exists(spark, path) else sorted(
                r[0] for r in spark.read.schema("batch long").parquet(path).distinct().collect())
        return self._done

    def _commit(self, spark: SparkSession, batch_id: int) -> None:
        spark.createDataFrame([(batch_id,)], "batch long").write.mode("overwrite").parquet(
            f"{self.root}/commits/batch={batch_id}")
        self._done = sorted(set(self.committed(spark)) | {batch_id})

    def _previous(self, spark: SparkSession, name: str, batch_id: int, schema: str) -> DataFrame:
        done = [b for b in self.committed(spark) if b < batch_id]
        if not done:
            return spark.createDataFrame([], schema)
        return spark.read.parquet(f"{self.root}/{name}/batch={done[-1]}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        enable_job_settings(spark)
        text = up.decoded(batch)
        heads = self._previous(spark, "headers", batch_id, "upload_id bigint, text string").unionByName(
            text.where(F.col("row_no") == 0).select("upload_id", "text")).dropDuplicates(["upload_id"])
        waiting = self._previous(spark, "waiting", batch_id, "upload_id bigint, row_no bigint, text string") \
            .unionByName(text.where(F.col("row_no") > 0))
        heads.write.mode("overwrite").parquet(f"{self.root}/headers/batch={batch_id}")
        heads = spark.read.parquet(f"{self.root}/headers/batch={batch_id}")
        known = heads.select("upload_id")
        ready = waiting.join(known, "upload_id", "left_semi")
        waiting.join(known, "upload_id", "left_anti").write.mode("overwrite").parquet(
            f"{self.root}/waiting/batch={batch_id}")
        classified = up.classify_rows(ready, up.header_maps_of(heads))
        up.typed_rows(classified).select(*STREAM_COLUMNS).write.mode("overwrite").parquet(
            f"{self.root}/lines/batch={batch_id}")
        up.rejected_rows(classified).write.mode("overwrite").parquet(f"{self.root}/rejected/batch={batch_id}")
        self._commit(spark, batch_id)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        done = self.committed(spark)
        return spark.read.parquet(f"{self.root}/{name}").where(F.col("batch").isin(done)).drop("batch")


def run_upload_stream(spark: SparkSession, source: str, schema, root: str,
                      files_per_trigger: int = 1) -> DataFrame:
    """Parse all upload files available under ``source``; return the typed rows."""
    enable_job_settings(spark)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    sink = UploadSink(f"{root}/table")
    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not sink.committed(spark):
        return spark.createDataFrame([], "upload_id bigint, row_no bigint, customer_code bigint, due_date date, "
                                         "model string, capacity string, quantity bigint, unit_price double")
    return sink.read(spark, "lines")
