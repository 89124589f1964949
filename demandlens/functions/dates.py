"""Export dates in mixed formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandlens.functions.text import trim_spaces

# Year, month and day with '/' or '-', optionally a space and a time of day;
# group 1 is the day part.
EXPORT_DATE = r"^(\d{4}[/-]\d{1,2}[/-]\d{1,2})(?: \d{1,2}:\d{2}(?::\d{2})?)?$"
# A date as typed in a request: year, month and day only.
ENTERED_DATE = r"^(\d{4}[/-]\d{1,2}[/-]\d{1,2})$"


def _parse(col: Column | str, pattern: str) -> Column:
    """One regex pass keeps the day part (empty when the text does not fit);
    ``try_to_date`` then rejects days that do not exist."""
    day = F.translate(F.regexp_extract(trim_spaces(col), pattern, 1), "/", "-")
    return F.try_to_date(day, "yyyy-M-d")


def parse_export_date(col: Column | str) -> Column:
    """The day of an export date; impossible days and other text are null."""
    return _parse(col, EXPORT_DATE)


def parse_entered_date(col: Column | str) -> Column:
    """A date typed as year-month-day with '-' or '/'."""
    return _parse(col, ENTERED_DATE)


def month_start(col: Column | str) -> Column:
    """First day of the calendar month."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")
