"""Jobs on the order book: export audit, backlog and booked demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlens.jobs.base import DEMAND_END, DEMAND_START, cleaned
from demandlens.operators import orders as ops
from demandlens.operators.lines import exclude_customer
from demandlens.sources.tables import read_table


def export_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What every monthly export added, changed and left unreadable."""
    return ops.export_audit(*(read_table(spark, tables, name) for name in ("order_lines", "customers", "products")))


def order_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Ordered but unshipped quantity per model at every month's end, and its overdue part."""
    columns = ["customer_code", "model", "quantity", "shipped_quantity", "order_date", "ship_date", "due_date"]
    return ops.backlog(exclude_customer(cleaned(spark, tables, columns)), DEMAND_START, DEMAND_END)


def order_book_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Demand of the three months after the data ends, from orders already booked."""
    lines = exclude_customer(cleaned(spark, tables, ["customer_code", "model", "quantity", "order_date", "due_date"]))
    return ops.order_book_forecast(lines, DEMAND_END)
