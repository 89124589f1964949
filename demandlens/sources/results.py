"""Result tables split into one folder per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with one subfolder per key value.

    Spark escapes characters that are unsafe in paths and keeps others
    (such as non-ASCII text) as written, so every key round-trips. Reading
    back with the written schema keeps key columns as text instead of letting
    partition discovery guess numbers.
    """
    schema = df.schema
    (df.repartition(*keys).write.mode("overwrite").partitionBy(*keys).format(fmt)
     .options(**({"header": "true"} if fmt == "csv" else {})).save(path))
    reader = df.sparkSession.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path).select(*schema.names)
