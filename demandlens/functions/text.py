"""Attribute text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space and the U+3000 ideographic space, trimmed from both ends.
EDGE_SPACES = " \t\n\r\f\u000b\u3000"

# Six product attributes that identify a series, in selection order.
ATTRIBUTES = ["model", "capacity", "poles", "contact", "connection", "voltage"]
# Attributes typed as numbers, which may carry a trailing ".0".
NUMERIC_ATTRIBUTES = {"capacity", "poles"}
# Default text for a missing model (a loose component) and for other attributes.
MISSING_MODEL = "部品"
MISSING_ATTRIBUTE = "-"


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing ASCII and ideographic spaces."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(EDGE_SPACES))


def clean_attribute(col: Column | str, numeric: bool = False) -> Column:
    """Trimmed attribute text; empty becomes null; numeric ones lose one ``.0``."""
    s = trim_spaces(col)
    s = F.when(s != "", s)
    if numeric:
        s = F.when(s.endswith(F.lit(".0")), F.substring(s, F.lit(1), F.length(s) - 2)).otherwise(s)
    return s


def fill_attribute(name: str, col: Column | str | None = None) -> Column:
    """Clean one of the six attributes and apply its default for null."""
    source = F.col(name) if col is None else col
    cleaned = clean_attribute(source, numeric=name in NUMERIC_ATTRIBUTES)
    default = MISSING_MODEL if name == "model" else MISSING_ATTRIBUTE
    return F.coalesce(cleaned, F.lit(default))


def selection_text(col: Column | str) -> Column:
    """A selection value as entered: trimmed, empty means unset (null)."""
    return clean_attribute(col)


def whole_number_text(col: Column | str) -> Column:
    """A numeric selection value (``10.0``) written as text without decimals."""
    c = F.col(col) if isinstance(col, str) else col
    as_double = c.cast("double")
    return F.when(as_double == F.floor(as_double), F.floor(as_double).cast("bigint").cast("string")) \
        .otherwise(as_double.cast("string"))
