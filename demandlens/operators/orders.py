"""What the order lines say beyond demand: how each export changed them, what is
ordered but not shipped yet, and how early demand is usually booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.dates import month_start, parse_export_date
from demandlens.functions.numbers import parse_whole
from demandlens.operators.lines import LINE_KEY
from demandlens.operators.series import month_sequence


def export_audit(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per calendar month of export: rows, lines, and how many of these are new,
    changed, without a readable quantity or due date, or of an unknown customer
    or product.

    A line changed if any value but its export time differs from its latest
    earlier export; two nulls are equal.
    """
    values = [c for c in lines.columns if c not in (*LINE_KEY, "exported_at")]
    # Dealt by line once: the versions per month and the comparison both follow that.
    dealt = lines.withColumn("export_month", month_start(F.to_date("exported_at"))).repartition(*LINE_KEY)
    versions = dealt.groupBy(*LINE_KEY, "export_month").agg(
        F.max_by(F.struct(*values), F.col("exported_at")).alias("line"), F.count("*").alias("n_rows"))
    exports = Window.partitionBy(*LINE_KEY).orderBy("export_month")
    before = F.lag("line").over(exports)
    known = F.row_number().over(exports) > 1
    flagged = versions.select(
        "export_month", "n_rows", "line.customer_code", "line.product_code", (~known).cast("int").alias("new_lines"),
        (known & ~F.col("line").eqNullSafe(before)).cast("int").alias("changed_lines"),
        parse_whole("line.quantity").isNull().cast("int").alias("no_quantity"),
        parse_export_date("line.due_date").isNull().cast("int").alias("no_due_date"))
    # Summed per customer and product first, so a key that holds many lines is one row in the joins.
    counts = ["n_rows", "new_lines", "changed_lines", "no_quantity", "no_due_date"]
    summed = flagged.groupBy("export_month", "customer_code", "product_code").agg(
        F.count("*").alias("n_lines"), *(F.sum(c).alias(c) for c in counts))
    joined = (summed.join(customers.select("customer_code", F.lit(True).alias("_customer")).distinct(), "customer_code", "left")
              .join(products.select("product_code", F.lit(True).alias("_product")).distinct(), "product_code", "left"))
    missing = lambda flag: F.sum(F.when(F.col(flag).isNull(), F.col("n_lines")).otherwise(0))
    return joined.groupBy("export_month").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_lines").alias("n_lines"), *(F.sum(c).alias(c) for c in counts[1:]),
        missing("_customer").alias("unknown_customer"), missing("_product").alias("unknown_product"))


def backlog(lines: DataFrame, start: str, end: str) -> DataFrame:
    """Open lines, their quantity and the overdue part of it per model at the end
    of every month from ``start`` to ``end``, from cleaned lines.

    A line is open from the month of its order to the month before it ships, and
    overdue from its due month on. It enters and leaves the sums once each, and
    running sums over the months give the state at every month's end. Lines that
    shipped on an unknown day are left out.
    """
    first, last = month_start(F.to_date(F.lit(start))), month_start(F.to_date(F.lit(end)))
    ordered = lines.where(F.col("order_date") <= F.to_date(F.lit(end))).where("shipped_quantity = 0 OR ship_date IS NOT NULL")
    opens, ships = F.greatest(month_start("order_date"), first), month_start("ship_date")
    quantity = F.coalesce(F.col("quantity"), F.lit(0))
    late = F.when(F.col("due_date").isNotNull(), F.greatest(opens, month_start("due_date")))
    none = F.lit(0)

    def event(month, sign, counted, overdue):
        return F.struct(month.alias("month"), (sign * counted).alias("open_lines"), (sign * counted * quantity).alias("open_quantity"),
                        (sign * overdue * quantity).alias("overdue_quantity"))

    one, minus = F.lit(1), F.lit(-1)
    is_open, is_late = ships.isNull() | (ships > opens), late.isNotNull() & (ships.isNull() | (ships > late))
    events = F.array(F.when(is_open, event(opens, one, one, none)), F.when(is_open, event(ships, minus, one, none)),
                     F.when(is_late, event(late, one, none, one)), F.when(is_late, event(ships, minus, none, one)),
                     event(first, one, none, none))  # keeps models whose lines are never open
    sums = ["open_lines", "open_quantity", "overdue_quantity"]
    monthly = (ordered.select("model", F.inline(F.filter(events, lambda e: e.isNotNull() & (e["month"] <= last))))
               .groupBy("model", "month").agg(*(F.sum(c).alias(c) for c in sums)))
    months = monthly.select("model").distinct().select("model", F.explode(month_sequence(start, end)).alias("month"))
    so_far = Window.partitionBy("model").orderBy("month")
    return months.join(monthly, ["model", "month"], "left").select(
        "model", "month", *(F.coalesce(F.sum(c).over(so_far), none).cast("long" if c == "open_lines" else "double").alias(c) for c in sums))


def order_book_forecast(lines: DataFrame, last_day: str, months_ahead: int = 3) -> DataFrame:
    """Demand of the months after ``last_day`` per model, from the orders booked
    for them by then and the share of a month's demand usually booked that early.

    The share is that of the year up to ``last_day``: what was ordered at least as
    many months before its due month. It is null if that year's demand is not
    positive, and so is the forecast.
    """
    end = F.to_date(F.lit(last_day))
    due, ordered = month_start("due_date"), month_start("order_date")
    ahead = F.months_between(due, month_start(end)).cast("int")
    early = F.months_between(due, ordered).cast("int")
    quantity = F.coalesce(F.col("quantity"), F.lit(0))
    known = lines.where(F.col("order_date") <= end).where(ahead.between(-11, months_ahead))
    leads = range(1, months_ahead + 1)
    sums = known.groupBy("model").agg(
        F.sum(F.when(ahead <= 0, quantity).otherwise(0)).alias("year"),
        *(F.sum(F.when((ahead <= 0) & (early >= k), quantity).otherwise(0)).alias(f"early_{k}") for k in leads),
        *(F.sum(F.when(ahead == k, quantity).otherwise(0)).alias(f"booked_{k}") for k in leads))
    rows = F.inline(F.array(*(F.struct(
        F.add_months(month_start(end), k).alias("month"), F.lit(k).alias("lead"), F.col(f"booked_{k}").cast("double").alias("booked"),
        F.when(F.col("year") > 0, F.col(f"early_{k}") / F.col("year")).alias("share")) for k in leads)))
    return sums.select("model", rows).withColumn("forecast", F.when(F.col("share") > 0, F.col("booked") / F.col("share")))
