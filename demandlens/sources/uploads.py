"""Uploaded order-line CSV files, stored one text line per row as CP932 bytes.

Decoding (``windows-31j``, where byte 0x5C is a backslash) and field
splitting run as JVM expressions, so no line passes through Python. A file's
header row becomes a small map from field name to position; data rows are
joined with their file's map, which is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.dates import parse_export_date
from demandlens.functions.numbers import parse_amount, parse_whole
from demandlens.functions.text import ATTRIBUTES, fill_attribute, trim_spaces
from demandlens.operators.lines import DATE_COLUMNS
from demandlens.operators.sizing import broadcast_if_small

CHARSET = "windows-31j"
# One CSV field: double-quoted with "" for a literal quote, or unquoted, where a
# quote inside is an ordinary character. Possessive, so fields of any length match
# without recursion.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
WELL_FORMED = rf"^{FIELD}(?:,{FIELD})*+$"
# Each field with the comma before it; a comma is put in front of the line so
# that every field, the first one too, has one and no match is empty.
COMMA_FIELD = rf",({FIELD})"

# Japanese header names of the upload files and the columns they map to.
HEADER_FIELDS = {
    "得意先コード": "customer_code",
    "納期": "due_date",
    "納期回答日": "due_reply_date",
    "弊社回答日": "our_reply_date",
    "受注日": "order_date",
    "出荷日": "ship_date",
    "型式": "model",
    "容量": "capacity",
    "極数": "poles",
    "接点構成": "contact",
    "接続方式": "connection",
    "操作電圧": "voltage",
    "数量": "quantity",
    "出荷数量": "shipped_quantity",
    "単価": "unit_price",
    "出荷金額": "shipped_amount",
    "材料外注計": "unit_variable_cost",
}
# Field values that mean "no value".
NULL_TOKENS = ["", "NA"]

TYPED_COLUMNS = ["upload_id", "row_no", "customer_code", *DATE_COLUMNS, *ATTRIBUTES, "quantity",
                 "shipped_quantity", "unit_price", "shipped_amount", "unit_variable_cost"]


def decode(col: Column | str) -> Column:
    """CP932 bytes as text."""
    return F.decode(F.col(col) if isinstance(col, str) else col, CHARSET)


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"')
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_fields(text: Column) -> Column:
    """The fields of one CSV line, quotes removed."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(COMMA_FIELD), 1), _unquote)


def decoded(uploads: DataFrame) -> DataFrame:
    """Upload lines with their text decoded."""
    return uploads.select("upload_id", "row_no", decode("line").alias("text"))


def header_fields(uploads: DataFrame) -> DataFrame:
    """One row per header field: position, raw name, trimmed name, mapped field."""
    return header_fields_of(decoded(uploads.where(F.col("row_no") == 0)))


def header_fields_of(heads: DataFrame) -> DataFrame:
    """Header fields of decoded header lines (``upload_id``, ``text``)."""
    mapping = F.create_map(*[F.lit(x) for kv in HEADER_FIELDS.items() for x in kv])
    fields = heads.select("upload_id", F.posexplode(split_fields(F.col("text"))).alias("position", "raw_name"))
    return fields.select("upload_id", F.col("position").cast("int"), "raw_name",
                         trim_spaces("raw_name").alias("name")) \
        .withColumn("field", F.element_at(mapping, F.col("name")))


def header_maps(uploads: DataFrame) -> DataFrame:
    """Per file: number of header fields and a map from column to position."""
    return header_maps_of(decoded(uploads.where(F.col("row_no") == 0)))


def header_maps_of(heads: DataFrame) -> DataFrame:
    """Header maps of decoded header lines (``upload_id``, ``text``)."""
    fields = header_fields_of(heads)
    firsts = fields.where(F.col("field").isNotNull()).groupBy("upload_id", "field").agg(
        F.min("position").alias("position"))
    widths = fields.groupBy("upload_id").agg(F.count(F.lit(1)).alias("width"))
    maps = firsts.groupBy("upload_id").agg(F.map_from_entries(F.collect_list(F.struct("field", "position")))
                                           .alias("columns"))
    return widths.join(maps, "upload_id", "left")


def classify_rows(data: DataFrame, headers: DataFrame) -> DataFrame:
    """Data rows with their fields and the reason they are malformed (or null).

    ``data`` has ``upload_id``, ``row_no`` and decoded ``text``. The first
    applicable reason wins: blank, unterminated quote, field count.
    """
    side = broadcast_if_small(headers)
    rows = data.join(side, "upload_id", "left").withColumn("fields", split_fields(F.col("text")))
    reason = (F.when(trim_spaces("text") == "", "blank")
              .when(~F.col("text").rlike(WELL_FORMED), "unterminated_quote")
              .when(F.col("width").isNull() | (F.size("fields") != F.col("width")), "field_count"))
    return rows.withColumn("reason", reason)


def _field(name: str) -> Column:
    return F.try_element_at(F.col("fields"), F.try_element_at(F.col("columns"), F.lit(name)) + 1)


def typed_rows(classified: DataFrame) -> DataFrame:
    """Well-formed data rows as typed order lines, cleaned like exported lines."""
    good = classified.where(F.col("reason").isNull())
    # Raw texts first, in their own projection, so that each field is looked
    # up once and the parsing expressions below stay small enough to compile.
    fields = good.select("upload_id", "row_no", *[_field(c).alias(c) for c in TYPED_COLUMNS[2:]])
    return typed_from_text(fields, ["upload_id", "row_no"])


def typed_from_text(fields: DataFrame, keep: list[str]) -> DataFrame:
    """Typed order lines from one text column per field (missing ones are null)."""
    present = {c: (F.col(c) if c in fields.columns else F.lit(None).cast("string")) for c in TYPED_COLUMNS[2:]}
    raw = fields.select(*keep, *[F.when(~trim_spaces(v).isin(*NULL_TOKENS), v).alias(c)
                                 for c, v in present.items()])
    exprs = {
        "customer_code": parse_whole("customer_code"),
        "quantity": parse_whole("quantity"),
        "shipped_quantity": parse_whole("shipped_quantity", default=0),
        "unit_price": parse_amount("unit_price"),
        "shipped_amount": parse_amount("shipped_amount"),
        "unit_variable_cost": parse_amount("unit_variable_cost"),
    }
    exprs.update({c: parse_export_date(c) for c in DATE_COLUMNS})
    exprs.update({a: fill_attribute(a) for a in ATTRIBUTES})
    return raw.select(*keep, *[exprs[c].alias(c) for c in TYPED_COLUMNS[2:]])


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Rows set aside, with the reason."""
    return classified.where(F.col("reason").isNotNull()).select("upload_id", "row_no", "reason")


def parse_uploads(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejected rows of every uploaded file."""
    data = decoded(uploads.where(F.col("row_no") > 0))
    classified = classify_rows(data, header_maps(uploads))
    return typed_rows(classified), rejected_rows(classified)
