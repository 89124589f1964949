"""Analysis requests: validation, selection matching and request series.

A request selects products by up to six attribute values; unset values match
anything. Matching every request against every line would be a non-equi
join. Instead, lines are first reduced to one row per attribute combination,
customer class and due date. Each request's *mask* says which attributes it
sets; there are at most 64 masks. Every reduced row is expanded once per mask
in use with the unset attributes blanked, re-aggregated, and then equi-joined
with the requests on (mask, attribute values). The request side is small and
is broadcast behind a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.dates import month_start, parse_entered_date
from demandlens.functions.text import ATTRIBUTES, selection_text, whole_number_text
from demandlens.operators.lines import EXCLUDED_CUSTOMER
from demandlens.operators.series import gap_fill
from demandlens.operators.sizing import broadcast_if_small

FEATURE_OPTION_NAMES = ["option1", "option2", "option3"]
TEST_SIZE_RANGE = (1, 48)
MIN_BINS = 5
TEXT_SELECTIONS = ["model", "contact", "connection", "voltage"]
NUMERIC_SELECTIONS = ["capacity", "poles"]

VALID_COLUMNS = ["request_id", "valid", "reason", "start_date", "end_date", *ATTRIBUTES,
                 "test_size", "feature_option", "bins"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Normalised selection and range of each request, or the first failed rule."""
    start = parse_entered_date("day1")
    end = parse_entered_date("day2")
    option = F.coalesce(F.col("feature_option"), F.lit("option1"))
    months = (F.year("_end") - F.year("_start")) * 12 + F.month("_end") - F.month("_start") + 1
    lo, hi = TEST_SIZE_RANGE
    reason = (F.when(F.col("_start").isNull() | F.col("_end").isNull(), "bad_date")
              .when(F.col("_start") > F.col("_end"), "reversed_range")
              .when(F.col("test_size").isNull() | ~F.col("test_size").between(lo, hi), "test_size")
              .when(F.col("bins").isNull() | (F.col("bins") < MIN_BINS), "bins")
              .when(~F.col("_option").isin(*FEATURE_OPTION_NAMES), "feature_option")
              .when(months <= F.col("test_size"), "range_too_short"))
    selection = {a: selection_text(a) for a in TEXT_SELECTIONS}
    selection.update({a: whole_number_text(a) for a in NUMERIC_SELECTIONS})
    out = requests.withColumns({"_start": start, "_end": end, "_option": option})
    out = out.withColumn("reason", reason)
    return out.select(
        "request_id", F.col("reason").isNull().alias("valid"), "reason",
        F.col("_start").alias("start_date"), F.col("_end").alias("end_date"),
        *[selection[a].alias(a) for a in ATTRIBUTES],
        F.col("test_size").cast("int"), F.col("_option").alias("feature_option"),
        F.col("bins").cast("int"), *[c for c in requests.columns if c == "prompt"])


def series_label(valid: DataFrame) -> DataFrame:
    """Set selection values joined with '_'; empty when nothing is set."""
    return valid.select("request_id", F.concat_ws("_", *[F.col(a) for a in ATTRIBUTES]).alias("label"))


def selection_mask(cols: list[str] = ATTRIBUTES) -> Column:
    """Bit i set when attribute i is part of the selection."""
    bits = [F.when(F.col(a).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, a in enumerate(cols)]
    total = bits[0]
    for b in bits[1:]:
        total = total + b
    return total


def by_period(lines: DataFrame, valid: DataFrame) -> DataFrame:
    """Lines with the due date moved back to the first day of its period.

    A period is a month, cut where the range of a request starts or ends within
    it. All its days lie in the same ranges, so requests match it as one day.
    """
    edges = valid.select(F.explode(F.array("start_date", F.date_add("end_date", 1))).alias("_edge"))
    cuts = broadcast_if_small(edges.groupBy(month_start("_edge").alias("_month")).agg(F.collect_set("_edge").alias("_cuts")))
    last_cut = F.array_max(F.filter("_cuts", lambda day: day <= F.col("due_date")))
    return (lines.withColumn("_month", month_start("due_date")).join(cuts, "_month", "left")
            .withColumn("due_date", F.greatest("_month", last_cut)).drop("_month", "_cuts"))


def daily_line_groups(clean: DataFrame, excluded_customer: int = EXCLUDED_CUSTOMER, by: Sequence[str] = ()) -> DataFrame:
    """Lines reduced to attribute combination, customer class and due date (and ``by``)."""
    return clean.groupBy(
        *by, *ATTRIBUTES, F.col("customer_code").eqNullSafe(F.lit(excluded_customer)).alias("excluded"),
        "due_date").agg(F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines"))


def match_requests(groups: DataFrame, valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pair each request with the line groups its selection matches.

    Returns one row per request and matching (excluded, due_date) group, with
    the request's range carried along, apart by the columns ``by``.
    """
    reqs = valid.withColumn("_mask", selection_mask())
    masks = sorted(r["_mask"] for r in reqs.select("_mask").distinct().collect())
    if not masks:
        masks = [0]
    # One copy of every group per selection mask in use (at most 64).
    expanded = groups.withColumn("_mask", F.explode(F.array(*[F.lit(m) for m in masks])))
    blanked = expanded.select(
        *by, "_mask", *[F.when((F.col("_mask").bitwiseAND(1 << i)) != 0, F.col(a)).alias(a)
                   for i, a in enumerate(ATTRIBUTES)],
        "excluded", "due_date", "quantity", "lines")
    # Copies that no request selects go before they are summed up.
    selections = broadcast_if_small(reqs.select("_mask", *ATTRIBUTES).distinct())
    selected = [blanked["_mask"] == selections["_mask"]] + [blanked[a].eqNullSafe(selections[a]) for a in ATTRIBUTES]
    per_mask = blanked.join(selections, selected, "left_semi").groupBy(*by, "_mask", *ATTRIBUTES, "excluded", "due_date").agg(
        F.sum("quantity").alias("quantity"), F.sum("lines").alias("lines"))
    side = broadcast_if_small(reqs.select("request_id", "_mask", *ATTRIBUTES, "start_date", "end_date"))
    cond = [per_mask["_mask"] == side["_mask"]] + [per_mask[a].eqNullSafe(side[a]) for a in ATTRIBUTES]
    return per_mask.join(side, cond).select(
        *by, "request_id", "start_date", "end_date", per_mask["excluded"], per_mask["due_date"],
        per_mask["quantity"], per_mask["lines"])


def request_series(matched: DataFrame, valid: DataFrame) -> DataFrame:
    """Gap-free monthly series of every valid request over its own range."""
    counted = matched.where(~F.col("excluded") & F.col("due_date").between(F.col("start_date"), F.col("end_date")))
    totals = counted.groupBy("request_id", month_start("due_date").alias("month")).agg(
        F.sum("quantity").cast("double").alias("value"))
    return fill_request_months(totals, valid)


def fill_request_months(totals: DataFrame, valid: DataFrame) -> DataFrame:
    """Totals spread over every month of each valid request's range."""
    spine = valid.select("request_id", F.explode(F.sequence(
        month_start("start_date"), month_start("end_date"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return gap_fill(spine, totals, ["request_id"])


def series_changes(matched: DataFrame, by: Sequence[str]) -> DataFrame:
    """Non-zero change of each request's monthly value, from matched signed lines."""
    counted = matched.where(~F.col("excluded") & F.col("due_date").between(F.col("start_date"), F.col("end_date")))
    return counted.groupBy("request_id", *by, month_start("due_date").alias("month")).agg(
        F.sum("quantity").cast("double").alias("change")).where("change != 0")


def request_coverage(matched: DataFrame, valid: DataFrame, series: DataFrame) -> DataFrame:
    """Matched lines of each request split by why they drop out."""
    in_range = F.col("due_date").between(F.col("start_date"), F.col("end_date"))
    n = F.col("lines")
    counts = matched.groupBy("request_id").agg(
        F.sum(n).alias("matched"),
        F.sum(F.when(~F.col("excluded") & in_range, n).otherwise(0)).alias("counted"),
        F.sum(F.when(F.col("excluded"), n).otherwise(0)).alias("excluded_customer"),
        F.sum(F.when(~F.col("excluded") & F.col("due_date").isNull(), n).otherwise(0)).alias("no_due_date"),
        F.sum(F.when(~F.col("excluded") & F.col("due_date").isNotNull() & ~in_range, n).otherwise(0))
        .alias("out_of_range"))
    active = series.groupBy("request_id").agg(F.count(F.when(F.col("value") != 0, 1)).alias("active_months"))
    cols = ["matched", "counted", "excluded_customer", "no_due_date", "out_of_range"]
    return (valid.select("request_id").join(counts, "request_id", "left").join(active, "request_id", "left")
            .select("request_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols],
                    F.coalesce("active_months", F.lit(0)).cast("bigint").alias("active_months")))

