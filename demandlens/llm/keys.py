"""Row keys that let per-text results find their rows again."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEYS = ["key", "twin"]


def row_keys(id_col: str, text_col: str) -> list[Column]:
    """Two numbers (``key`` and ``twin``) that only rows of equal texts share.

    The first is the id, or for a null id a hash of the text; the second is
    another hash of the text. So rows that repeat an id with another text, and
    rows without an id, are told apart, and what is found for one of several
    equal rows holds for all. A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return [F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text, F.lit("no id"))).alias("key"), F.xxhash64(text).alias("twin")]
