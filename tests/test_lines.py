"""Export merging and cleaning of order-line text."""

from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import functions as F

from demandlens.functions.dates import parse_export_date
from demandlens.functions.numbers import parse_amount, parse_whole, round_half_even
from demandlens.functions.text import fill_attribute
from demandlens.jobs.lines import merge_exports
from demandlens.operators.lines import current_lines, exclude_customer
from demandlens.session import work_folder

# Each test run merges into tables of its own.
RUN = uuid4().hex

SCHEMA = "order_no string, line_no int, exported_at timestamp, customer_code bigint, quantity string"


def exports(spark):
    # Made-up export rows: a revision, an exact copy and a line missing from the newer export.
    rows = [("SO1", 1, datetime(2020, 1, 1), 1, "\\5"), ("SO1", 1, datetime(2020, 2, 1), 1, "\\7"),
            ("SO1", 1, datetime(2020, 2, 1), 1, "\\7"), ("SO1", 2, datetime(2020, 1, 1), None, "\\1"),
            ("SO2", 1, datetime(2020, 1, 1), 9999, "\\2")]
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_version_wins(spark):
    cur = {(r["order_no"], r["line_no"]): r["quantity"] for r in current_lines(exports(spark)).collect()}
    assert cur == {("SO1", 1): "\\7", ("SO1", 2): "\\1", ("SO2", 1): "\\2"}


def test_merge_any_split_and_rerun(spark):
    df = exports(spark)
    root_one = work_folder(spark, "test_merge_one", RUN)
    root_two = work_folder(spark, "test_merge_two", RUN)
    one = merge_exports(spark, df, root_one)
    merge_exports(spark, df.where(F.col("exported_at") > datetime(2020, 1, 15)), root_two)
    two = merge_exports(spark, df.where(F.col("exported_at") < datetime(2020, 1, 15)), root_two)
    assert sorted(one.collect()) == sorted(two.collect())
    again = merge_exports(spark, df, root_one)
    assert sorted(again.collect()) == sorted(one.collect())


def test_exclude_keeps_null_customer(spark):
    kept = {r["line_no"] for r in exclude_customer(current_lines(exports(spark))).collect()}
    assert kept == {1, 2} and exclude_customer(current_lines(exports(spark))).count() == 2


def values(spark, expr, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_numbers(spark):
    assert values(spark, parse_amount, ["\\12,500", "12500", " \\12500", "NA", "未定", "", None, "\\-3.5"]) == \
        [12500.0, 12500.0, 12500.0, None, None, None, None, -3.5]
    assert values(spark, parse_whole, ["\\-3", "\\1,200", "1.5", "TBD", " 7 "]) == [-3, 1200, None, None, 7]
    assert values(spark, lambda c: parse_whole(c, default=0), [None, "x"]) == [0, 0]


def test_dates(spark):
    got = values(spark, parse_export_date, ["2021/3/5", "2021-03-05", "2021/03/05 0:00", "2021/3/5 14:07:09",
                                            "2019/2/30", "0000/00/00", "未定", "TBD", " ", "2021/3/5x"])
    assert got == [date(2021, 3, 5)] * 4 + [None] * 6


def test_attributes(spark):
    assert values(spark, lambda c: fill_attribute("model", c), ["KMX　", " kmx ", None, "　", "ＡＣ"]) == \
        ["KMX", "kmx", "部品", "部品", "ＡＣ"]
    assert values(spark, lambda c: fill_attribute("capacity", c), ["12.0", "12.05", None, "9 "]) == \
        ["12", "12.05", "-", "9"]


def test_round_half_even(spark):
    assert values(spark, round_half_even, [0.125, 0.375, 2.5, None]) == [0.12, 0.38, 2.5, None]
