"""CP932 upload parsing, and request series built from the parsed lines."""

from datetime import date

from demandlens.plans import requests as rq
from demandlens.sources import uploads as up

# A made-up upload file, one CSV line per row, encoded as CP932 below.
HAND_WORKED = [
    "得意先コード, 納期 ,納期回答日,弊社回答日,受注日,出荷日,型式,容量,極数,接点構成,接続方式,操作電圧,数量,出荷数量,単価,出荷金額,材料外注計",
    "1001,2020/1/15,2020/1/8,2020/1/8,2020/1/6,2020/1/14,A,10,3,1a1b,front,AC100V,\\5,\\5,\\1200,\\6000,700",
    "1002,2020/1/15,,,,,A,10,3,,,,\\3,,\\1200,,700",
    "9999,2020/1/20,,,,,A,10,3,,,,\\100,,\\1200,,700",
    ",2020/3/1,,,,,A,10,3,,,,\\7,,\\1200,,700",
    "1001,2020/4/30,,,,,A,10,3,,,,\\-2,,\\1200,,700",
    "1001,2020/5/1,,,,,A,10,3,,,,\\9,,\\1200,,700",
    "1001,未定,,,,,A,10,3,,,,\\4,,\\1200,,700",
    "1001,2020/1/1,,,,,,10,3,,,,\\6,,\\1200,,700",
    "1001,2020/3/10,,,,,A,20,3,①髙,,,\\11,,\\1200,,700",
]
MALFORMED = ["   ", '1001,"2020/1/15,A', "1001,2020/1/15,A", '1003,2020/2/1,,,,,"A,""x""",10,3,,,,\\1,,\\1,,1']


def upload_frame(spark, lines, upload_id=1):
    rows = [(upload_id, i, bytearray(text.encode("cp932"))) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "upload_id bigint, row_no bigint, line binary")


def test_headers_trimmed_and_mapped(spark):
    h = {r["position"]: r for r in up.header_fields(upload_frame(spark, HAND_WORKED)).collect()}
    assert h[1]["raw_name"] == " 納期 " and h[1]["name"] == "納期" and h[1]["field"] == "due_date"
    assert len(h) == 17


def test_typed_rows_and_rejects(spark):
    typed, rejected = up.parse_uploads(upload_frame(spark, HAND_WORKED + MALFORMED))
    rows = {r["row_no"]: r for r in typed.collect()}
    assert len(rows) == 10
    assert rows[9]["contact"] == "①髙" and rows[9]["quantity"] == 11
    assert rows[7]["due_date"] is None and rows[8]["model"] == "部品"
    assert rows[1]["unit_price"] == 1200.0 and rows[2]["shipped_quantity"] == 0
    assert rows[13]["model"] == 'A,"x"'
    reasons = {r["row_no"]: r["reason"] for r in rejected.collect()}
    assert reasons == {10: "blank", 11: "unterminated_quote", 12: "field_count"}


def request_frame(spark, selections):
    rows = [(i, "2020-1-1", "2020/4/30", sel.get("model"), sel.get("capacity"), None, None, None, None,
             1, None, 5, None) for i, sel in enumerate(selections)]
    return spark.createDataFrame(rows, "request_id bigint, day1 string, day2 string, model string, capacity double, "
                                       "poles double, contact string, connection string, voltage string, "
                                       "test_size int, feature_option string, bins int, prompt string")


def test_request_series_from_upload(spark):
    typed, _ = up.parse_uploads(upload_frame(spark, HAND_WORKED))
    valid = rq.validate_requests(request_frame(spark, [{}, {"model": "A", "capacity": 10.0},
                                                       {"model": "部品"}, {"model": "Z"}])).where("valid")
    series = rq.request_series(rq.match_requests(rq.daily_line_groups(typed), valid), valid)
    got = {}
    for r in series.orderBy("request_id", "month").collect():
        got.setdefault(r["request_id"], []).append(r["value"])
    assert got == {0: [14, 0, 18, -2], 1: [8, 0, 7, -2], 2: [6, 0, 0, 0], 3: [0, 0, 0, 0]}
    months = [r["month"] for r in series.where("request_id = 0").orderBy("month").collect()]
    assert months[0] == date(2020, 1, 1) and months[-1] == date(2020, 4, 1)


def test_csv_file_gives_expected_series(spark, tmp_path):
    from demandlens.sources.csv_files import typed_orders_csv
    path = tmp_path / "orders.csv"
    path.write_bytes(("\r\n".join(HAND_WORKED) + "\r\n").encode("cp932"))
    typed = typed_orders_csv(spark, str(path))
    assert typed.count() == 9
    assert typed.where("contact = '①髙'").count() == 1
    valid = rq.validate_requests(request_frame(spark, [{}, {"model": "A", "capacity": 10.0}])).where("valid")
    series = rq.request_series(rq.match_requests(rq.daily_line_groups(typed), valid), valid)
    got = {}
    for r in series.orderBy("request_id", "month").collect():
        got.setdefault(r["request_id"], []).append(r["value"])
    assert got == {0: [14, 0, 18, -2], 1: [8, 0, 7, -2]}
