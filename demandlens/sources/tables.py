"""Read the order, customer, product, request and upload tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_state(spark: SparkSession, folder: str, *names: str) -> str:
    """A text that changes when files of the tables are added, replaced or removed.

    It is built from file names, sizes and times; no column is read.
    """
    about = [f"_metadata.{c}" for c in ("file_path", "file_size", "file_modification_time")]
    states = []
    for name in names:
        files = read_table(spark, folder, name).select(*about).distinct()
        states.append(str(files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]))
    return "|".join(states)
