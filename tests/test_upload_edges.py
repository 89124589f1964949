"""Upload lines that are long, cut short or oddly quoted."""

import pytest

from demandlens.sources.uploads import classify_rows, decoded, header_maps

# Made-up lines of a two-column upload: bytes, expected reason, expected fields.
LINES = [
    (b'"' + b"a" * 50_000 + b'",1', None, ["a" * 50_000, "1"]),
    (b'"' + b'""' * 50_000 + b'",1', None, ['"' * 50_000, "1"]),
    (b'1/2" A,1', None, ['1/2" A', "1"]),
    (b'"open,1', "unterminated_quote", None),
    (b"\t", "blank", None),
    ("　".encode("cp932"), "blank", None),
    (b",", None, ["", ""]),
    ("型,数".encode("cp932")[:-1], None, None),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(1, 0, "型式,数量".encode("cp932")), *((1, i, line) for i, (line, *_) in enumerate(LINES, 1))]
    uploads = spark.createDataFrame(rows, "upload_id long, row_no long, line binary")
    return {r.row_no: r for r in classify_rows(decoded(uploads.where("row_no > 0")), header_maps(uploads)).collect()}


@pytest.mark.parametrize("row_no", range(1, len(LINES) + 1))
def test_line(classified, row_no):
    _, reason, fields = LINES[row_no - 1]
    assert classified[row_no].reason == reason
    if fields is not None:
        assert classified[row_no].fields == fields
