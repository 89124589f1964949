"""Upload parsing equals a plain Python parse of every line of the tables."""

import re

import duckdb
import pytest

from demandlens.jobs import uploads as jobs

FIELD = r'(?:"(?:[^"]|"")*"|[^,"]*)'


def python_parse(path):
    rows = duckdb.sql(f"SELECT upload_id, row_no, line FROM '{path}'").fetchall()
    text = {(u, r): bytes(b).decode("cp932") for u, r, b in rows}
    width = {u: len(re.findall(rf",({FIELD})", "," + t)) for (u, r), t in text.items() if r == 0}
    reasons, fields = {}, {}
    for (u, r), t in text.items():
        if r == 0:
            continue
        if t.strip() == "":
            reasons[(u, r)] = "blank"
        elif not re.fullmatch(rf"{FIELD}(?:,{FIELD})*", t):
            reasons[(u, r)] = "unterminated_quote"
        else:
            parts = re.findall(rf",({FIELD})", "," + t)
            if len(parts) != width.get(u, -1):
                reasons[(u, r)] = "field_count"
            else:
                fields[(u, r)] = [p[1:-1].replace('""', '"') if p.startswith('"') else p for p in parts]
    return reasons, fields


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_reasons_and_rows(spark, data_dir, folder):
    tables = str(data_dir / folder)
    reasons, fields = python_parse(f"{tables}/upload_lines.parquet")
    got = {(r["upload_id"], r["row_no"]): r["reason"] for r in jobs.upload_rejects(spark, tables).collect()}
    assert got == reasons
    typed = jobs.ingest_upload_csv(spark, tables).select("upload_id", "row_no", "customer_code").collect()
    assert {(r["upload_id"], r["row_no"]) for r in typed} == set(fields)
    for r in typed:
        raw = fields[(r["upload_id"], r["row_no"])][0].strip()
        expected = int(raw.replace("\\", "").replace(",", "")) if re.fullmatch(r"[\\,]*-?\d[\d,]*", raw) else None
        assert r["customer_code"] == expected
