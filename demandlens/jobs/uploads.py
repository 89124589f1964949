"""Jobs on uploaded CSV files: headers, typed rows and rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlens.operators.lines import counting_lines
from demandlens.operators.series import monthly_series
from demandlens.session import enable_job_settings, work_folder
from demandlens.sources import uploads as up
from demandlens.sources.results import write_partitioned
from demandlens.sources.tables import read_table

# Due dates that an uploaded file is analysed for.
UPLOAD_START = "2016-03-01"
UPLOAD_END = "2024-12-31"


def _uploads(spark: SparkSession, tables: str) -> DataFrame:
    enable_job_settings(spark)
    return read_table(spark, tables, "upload_lines")


def normalize_headers(spark: SparkSession, tables: str) -> DataFrame:
    """Every header field of every upload: raw and trimmed name and the column it maps to."""
    return up.header_fields(_uploads(spark, tables))


def ingest_upload_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Typed rows of all uploads; rejected rows are written apart with their reason."""
    typed, rejected = up.parse_uploads(_uploads(spark, tables))
    root = work_folder(spark, "ingest_upload_csv", tables)
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    typed.write.mode("overwrite").parquet(f"{root}/lines")
    return spark.read.parquet(f"{root}/lines")


def upload_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Malformed data rows of every upload with the reason."""
    return up.parse_uploads(_uploads(spark, tables))[1]


def upload_demand_series(spark: SparkSession, tables: str) -> DataFrame:
    """Gap-free monthly demand per model of every upload on its own; one result
    folder per upload.

    Uploaded lines carry no order number, so equal lines all count.
    """
    typed, _ = up.parse_uploads(_uploads(spark, tables))
    keys = ["upload_id", "model"]
    series = monthly_series(counting_lines(typed, UPLOAD_START, UPLOAD_END), keys, UPLOAD_START, UPLOAD_END)
    return write_partitioned(series, work_folder(spark, "upload_demand_series", tables), ["upload_id"])
