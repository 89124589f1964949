"""Order lines: merge exports, clean export text, filter and derive amounts.

Each export carries order lines again, possibly revised. The current version of
a line is the one from the latest export. Merging is one aggregation keyed by
``(order_no, line_no)``: ``max_by`` runs partially before the shuffle, so exact
repeats and stale versions collapse map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.dates import month_start, parse_export_date
from demandlens.functions.numbers import parse_amount, parse_whole
from demandlens.functions.text import ATTRIBUTES, fill_attribute
from demandlens.operators.sizing import broadcast_if_small

LINE_KEY = ["order_no", "line_no"]
DATE_COLUMNS = ["due_date", "due_reply_date", "our_reply_date", "order_date", "ship_date"]
# Internal transfers, left out of demand.
EXCLUDED_CUSTOMER = 9999

CLEAN_COLUMNS = (["order_no", "line_no", "customer_code", "product_code"] + DATE_COLUMNS + ATTRIBUTES
                 + ["quantity", "shipped_quantity", "unit_price", "shipped_amount", "unit_variable_cost"])


def current_lines(lines: DataFrame, version_col: str = "exported_at") -> DataFrame:
    """One row per order line: the version from the latest export.

    Versions that tie on the export time are identical copies, so the choice
    among them cannot matter. Merging any split or order of the exports gives
    the same rows.
    """
    others = [c for c in lines.columns if c not in LINE_KEY]
    latest = (lines.groupBy(*LINE_KEY)
              .agg(F.max_by(F.struct(*others), F.col(version_col)).alias("_v")))
    return latest.select(*LINE_KEY, *[F.col(f"_v.{c}").alias(c) for c in others])


def clean_lines(lines: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Typed order lines from export text, one per row, with columns ``also`` as they are.

    Only the columns present are cleaned, so a job that reads a few columns
    carries only those through the cleaning and the merge.
    """
    exprs: dict[str, Column] = {
        "quantity": parse_whole("quantity"),
        "shipped_quantity": parse_whole("shipped_quantity", default=0),
        "unit_price": parse_amount("unit_price"),
        "shipped_amount": parse_amount("shipped_amount"),
    }
    for c in DATE_COLUMNS:
        exprs[c] = parse_export_date(c)
    for a in ATTRIBUTES:
        exprs[a] = fill_attribute(a)
    present = [c for c in CLEAN_COLUMNS if c in lines.columns]
    return lines.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in present], *also)


def typed_changes(signed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Typed values of lines that enter demand (``sign`` 1) or leave it (-1).

    The quantity carries the sign; an unreadable one adds nothing.
    """
    return signed.select(
        *by, "sign", "customer_code", parse_export_date("due_date").alias("due_date"),
        (F.coalesce(parse_whole("quantity"), F.lit(0)) * F.col("sign")).alias("quantity"), *(fill_attribute(a).alias(a) for a in ATTRIBUTES))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines whose quantity or due date cannot be read, with the reason.

    Input is raw current lines; the cleaned values are computed alongside the
    untouched text so that the reason and raw values come from one pass.
    """
    q = parse_whole("quantity")
    d = parse_export_date("due_date")
    reason = (F.when(q.isNull() & d.isNull(), "both")
              .when(q.isNull(), "quantity")
              .when(d.isNull(), "due_date"))
    return (lines.select(*LINE_KEY, reason.alias("reason"),
                         F.col("quantity").alias("raw_quantity"),
                         F.col("due_date").alias("raw_due_date"))
            .where(F.col("reason").isNotNull()))


def exclude_customer(lines: DataFrame, code: int = EXCLUDED_CUSTOMER) -> DataFrame:
    """Drop one customer; lines without a customer code stay."""
    return lines.where(~F.col("customer_code").eqNullSafe(F.lit(code)))


def filter_date_range(lines: DataFrame, start: str, end: str, col: str = "due_date") -> DataFrame:
    """Keep lines whose (cleaned) date lies in ``[start, end]``; null dates drop."""
    return lines.where(F.col(col).between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def filter_attributes(lines: DataFrame, filters: dict[str, str | None]) -> DataFrame:
    """AND of exact equalities on cleaned attributes; unset values add nothing."""
    out = lines
    for name, value in filters.items():
        if value is None or value == "":
            continue
        out = out.where(F.col(name) == F.lit(value))
    return out


def derive_amounts(lines: DataFrame) -> DataFrame:
    """Order amount, variable cost and gross profit of cleaned lines."""
    amount = F.col("quantity") * F.col("unit_price")
    cost = F.col("quantity") * F.col("unit_variable_cost")
    return lines.withColumns({
        "order_amount": amount,
        "variable_cost": cost,
        "gross_profit": amount - cost,
    })


def counting_lines(clean: DataFrame, start: str, end: str,
                   excluded_customer: int = EXCLUDED_CUSTOMER) -> DataFrame:
    """Cleaned lines that count as demand: customer kept, due date in range."""
    return filter_date_range(exclude_customer(clean, excluded_customer), start, end) \
        .withColumn("month", month_start("due_date"))


def attribute_mismatches(clean: DataFrame, products: DataFrame) -> DataFrame:
    """One row per line and attribute whose cleaned text differs from the catalogue.

    The catalogue is joined on ``product_code``; lines without a known product
    drop out in the inner join. The catalogue is broadcast after a size
    check, so a product holding many lines does not skew a shuffle join.
    """
    catalogue = broadcast_if_small(products.select(
        "product_code", *[fill_attribute(a).alias(f"cat_{a}") for a in ATTRIBUTES]))
    joined = clean.select("order_no", "line_no", "product_code", *ATTRIBUTES) \
        .join(catalogue, "product_code")
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("line_value"),
                               F.col(f"cat_{a}").alias("catalogue_value")) for a in ATTRIBUTES])
    return (joined.select("order_no", "line_no", F.inline(pairs))
            .where(F.col("line_value") != F.col("catalogue_value")))

