"""Settings for tasks that read whole texts in Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from demandlens.session import ship_package

# Texts vary from a few bytes to megabytes, so batches are bounded by bytes too.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable in workers and keep their batches small."""
    ship_package(spark)
    for name, value in BATCH_SETTINGS.items():
        spark.conf.set(name, value)
