"""Yen-text amounts and quantities, and display rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandlens.functions.text import trim_spaces

# Text that reads as a decimal number with an optional sign.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)$"
# Text that reads as a whole number with an optional sign.
WHOLE_TEXT = r"^[+-]?\d+$"
# Every backslash (the yen sign of the export) and thousands comma.
YEN_AND_COMMAS = "\\,"


def _strip_number(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return trim_spaces(F.translate(c, YEN_AND_COMMAS, ""))


def parse_amount(col: Column | str) -> Column:
    """Yen text such as ``\\12,500`` as a double; anything unreadable is null."""
    s = _strip_number(col)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def parse_whole(col: Column | str, default: int | None = None) -> Column:
    """Yen text as a whole number (long); fractions and other text are null."""
    s = _strip_number(col)
    value = F.when(s.rlike(WHOLE_TEXT), s.try_cast("bigint"))
    return value if default is None else F.coalesce(value, F.lit(default).cast("bigint"))


def round_half_even(col: Column | str, digits: int = 2) -> Column:
    """Round the scaled double to the nearest integer, exact halves to even.

    ``rint`` works on the double ``x * 10**digits`` as computed, which is what
    a display layer sees; ``bround`` rounds the decimal value instead.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(c * scale) / scale + F.lit(0.0)
