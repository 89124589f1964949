"""Shared inputs of the jobs: current lines, cleaned lines and model series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from demandlens.functions.text import ATTRIBUTES

from demandlens.operators.lines import clean_lines, counting_lines, current_lines
from demandlens.operators.series import monthly_series
from demandlens.session import cut_lineage
from demandlens.sources.tables import read_table

# Range of the product demand series.
DEMAND_START = "2015-01-01"
DEMAND_END = "2025-12-31"
# Months held out for testing, also the forecast horizon.
TEST_SIZE = 24
MODEL_KEYS = ["model"]


# Columns a demand count needs besides its series keys.
COUNTING_COLUMNS = ["customer_code", "due_date", "quantity"]


def exported(spark: SparkSession, tables: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Order lines as exported, reading only ``columns`` (all when None) and what a merge needs."""
    lines = read_table(spark, tables, "order_lines")
    if columns is not None:
        keep = ["order_no", "line_no", "exported_at", *[c for c in columns if c not in ("order_no", "line_no")]]
        lines = lines.select(*dict.fromkeys(keep))
    return lines


def current(spark: SparkSession, tables: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current order lines, reading only ``columns`` (all when None).

    The projection is applied before the merge, so the scan reads and the
    shuffle carries only what the job uses.
    """
    return current_lines(exported(spark, tables, columns))


def cleaned(spark: SparkSession, tables: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current lines with typed values, reading only ``columns`` (all when None).

    Text is read before the merge: the shuffle carries typed values, and filters
    above it do not read the same text again.
    """
    return current_lines(clean_lines(exported(spark, tables, columns), also=["exported_at"])).drop("exported_at")


def counting(spark: SparkSession, tables: str, keys: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Counting lines with the given series keys and what a demand count needs."""
    return counting_lines(cleaned(spark, tables, [*COUNTING_COLUMNS, *keys]), DEMAND_START, DEMAND_END)


def model_series(spark: SparkSession, tables: str, keys=MODEL_KEYS, materialize: bool = True) -> DataFrame:
    """Gap-free monthly demand per model over the demand range.

    The series is small next to the order lines (one row per series and
    month), and most jobs read it more than once (windows, joins with its own
    aggregates). It is materialised once in the checkpoint folder, so the
    lines are scanned and merged once per job and the plan above it starts
    from stored rows.
    """
    series = monthly_series(counting(spark, tables, keys), keys, DEMAND_START, DEMAND_END)
    return cut_lineage(series) if materialize else series
