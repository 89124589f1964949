"""Order-line CSV files as exported by the sales system: CP932 text with a
header row of Japanese names, which may be padded with spaces.

Spark's CSV reader decodes the files (``windows-31j``, so byte 0x5C reads as
a backslash) and splits them; the header names are trimmed and mapped to
column names, and the values are cleaned exactly like uploaded files.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.session import enable_job_settings
from demandlens.sources.uploads import CHARSET, HEADER_FIELDS, typed_from_text

EDGE = " \t　"


def normalize_header_names(df: DataFrame, mapping: dict[str, str] = HEADER_FIELDS) -> DataFrame:
    """Trim ASCII and ideographic spaces off column names, then rename known ones.

    Unknown columns keep their trimmed name.
    """
    trimmed = [c.strip(EDGE) for c in df.columns]
    return df.toDF(*trimmed).withColumnsRenamed({k: v for k, v in mapping.items() if k in trimmed})


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files of ``path`` in groups with the same first line.

    One job looks at the first block of every file, however many there are, and
    only one row per different header comes back. Files without a line are left out.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"), "value")  # the place rises along a file
    heads = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    return [[unquote(file) for file in row.files] for row in heads.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()]


def read_orders_csv(spark: SparkSession, path: str, encoding: str = CHARSET) -> DataFrame:
    """Raw text columns of CSV order-line files (a file, folder or glob).

    Every value is read as text; the double quote escapes itself, because the
    default escape character (the backslash) is the yen sign in these files.

    Spark names the columns of all files in one read by a single header, so
    files are read together only if their headers are equal. Files may order
    their columns differently; a column that a file lacks is null there.
    """
    enable_job_settings(spark)
    reader = (spark.read.option("header", "true").option("encoding", encoding).option("escape", '"')
              .option("inferSchema", "false"))
    parts = [normalize_header_names(reader.csv(files)).withColumn("source_file", F.input_file_name())
             for files in files_by_header(spark, path) or [[path]]]
    return reduce(lambda some, more: some.unionByName(more, allowMissingColumns=True), parts)


def typed_orders_csv(spark: SparkSession, path: str, encoding: str = CHARSET) -> DataFrame:
    """Typed, cleaned order lines of CSV files, with their source file."""
    raw = read_orders_csv(spark, path, encoding)
    return typed_from_text(raw, ["source_file"])


