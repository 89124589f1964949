"""Jobs on order lines: merging exports, cleaning, quarantine and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlens.functions.dates import parse_export_date
from demandlens.functions.numbers import parse_amount, parse_whole
from demandlens.functions.text import ATTRIBUTES, fill_attribute
from demandlens.jobs.base import cleaned, current
from demandlens.operators import lines as ops
from demandlens.session import work_folder
from demandlens.sources.line_log import LineLog
from demandlens.sources.tables import read_table

# The selection used by the attribute filter job.
SAMPLE_SELECTION = {"model": "RLA", "capacity": "32"}
# Range of the date filter job.
FILTER_START = "2016-03-01"
FILTER_END = "2024-12-31"


def merge_exports(spark: SparkSession, exports: DataFrame, log_root: str) -> DataFrame:
    """Merge exports into the maintained current lines and return these.

    Merging the same exports again changes nothing, and a run that stopped
    halfway is simply redone.
    """
    log = LineLog(spark, log_root)
    log.merge(exports)
    return log.current()


def maintained_lines(spark: SparkSession, tables: str) -> LineLog:
    """The log of current lines, brought up to date with the exports in ``tables``."""
    log = LineLog(spark, work_folder(spark, "current_lines", tables))
    log.merge_files(read_table(spark, tables, "order_lines"))
    return log


def upsert_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """One current row per order line, from maintained lines; a rerun without
    new export files writes nothing."""
    return maintained_lines(spark, tables).current()


def clean_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Typed current lines, written as a table and read back."""
    path = work_folder(spark, "clean_order_lines", tables)
    cleaned(spark, tables).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantine_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Current lines whose quantity or due date is unreadable, with the reason."""
    path = work_folder(spark, "quarantine_order_lines", tables)
    ops.quarantine_lines(current(spark, tables, ["quantity", "due_date"])).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def parse_currency(spark: SparkSession, tables: str) -> DataFrame:
    """Unit price and shipped amount of every current line as numbers."""
    return current(spark, tables, ["unit_price", "shipped_amount"]).select(
        *ops.LINE_KEY, parse_amount("unit_price").alias("unit_price"),
        parse_amount("shipped_amount").alias("shipped_amount"))


def parse_quantity(spark: SparkSession, tables: str) -> DataFrame:
    """Ordered and shipped quantity of every current line as whole numbers; unshipped is 0."""
    return current(spark, tables, ["quantity", "shipped_quantity"]).select(
        *ops.LINE_KEY, parse_whole("quantity").alias("quantity"),
        parse_whole("shipped_quantity", default=0).alias("shipped_quantity"))


def coerce_dates(spark: SparkSession, tables: str) -> DataFrame:
    """The five dates of every current line, read from their mixed export forms."""
    return current(spark, tables, ops.DATE_COLUMNS).select(
        *ops.LINE_KEY, *[parse_export_date(c).alias(c) for c in ops.DATE_COLUMNS])


def fill_attributes(spark: SparkSession, tables: str) -> DataFrame:
    """The six product attributes of every current line, trimmed, with defaults for missing ones."""
    return current(spark, tables, ATTRIBUTES).select(*ops.LINE_KEY, *[fill_attribute(a).alias(a) for a in ATTRIBUTES])


def derive_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Order amount, variable cost and gross profit of current lines outside the excluded customer."""
    lines = ops.exclude_customer(cleaned(spark, tables, ["customer_code", "quantity", "unit_price",
                                                         "unit_variable_cost"]))
    return ops.derive_amounts(lines).select(*ops.LINE_KEY, "order_amount", "variable_cost", "gross_profit")


def exclude_customer(spark: SparkSession, tables: str) -> DataFrame:
    """Current lines of every customer but the internal one; lines without a customer stay."""
    return ops.exclude_customer(current(spark, tables, ["customer_code"])).select(*ops.LINE_KEY, "customer_code")


def filter_date_range(spark: SparkSession, tables: str) -> DataFrame:
    """Current lines due within the filter range, both days included."""
    lines = current(spark, tables, ["due_date"]).select(*ops.LINE_KEY, parse_export_date("due_date").alias("due_date"))
    return ops.filter_date_range(lines, FILTER_START, FILTER_END)


def filter_attributes(spark: SparkSession, tables: str) -> DataFrame:
    """Current lines matching the sample selection on their cleaned attributes."""
    lines = current(spark, tables, ["model", "capacity"]).select(
        *ops.LINE_KEY, fill_attribute("model").alias("model"), fill_attribute("capacity").alias("capacity"))
    return ops.filter_attributes(lines, SAMPLE_SELECTION)


def attribute_mismatch_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Line attributes that differ from the catalogue entry of the line's product."""
    lines = cleaned(spark, tables, ["product_code", *ATTRIBUTES])
    return ops.attribute_mismatches(lines, read_table(spark, tables, "products"))

