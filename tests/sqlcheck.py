"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["order_lines", "customers", "products", "requests", "upload_lines"]


def duck(folder) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _cell(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(None if pd.isna(x) else float(x) for x in v)
    if v is None or (not isinstance(v, (str, bytes, tuple)) and pd.isna(v)):
        return None
    return v


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    keys = df.map(_cell).astype(str)
    order = keys.sort_values(list(df.columns)).index
    return df.loc[order].reset_index(drop=True)


def differences(spark_df, con, sql: str, rtol: float = 1e-9, atol: float = 1e-9) -> str | None:
    """None when the rows agree (as multisets, floats within tolerance)."""
    a = spark_df.toPandas()
    b = con.execute(sql).fetchdf()
    if list(a.columns) != list(b.columns):
        return f"columns {list(a.columns)} vs {list(b.columns)}"
    if len(a) != len(b):
        return f"rows {len(a)} vs {len(b)}"
    a, b = _sorted(a), _sorted(b)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c], b[c])):
            x, y = _cell(x), _cell(y)
            if x is None or y is None:
                if (x is None) != (y is None):
                    return f"{c} row {i}: {x!r} vs {y!r}"
            elif isinstance(x, float) or isinstance(y, float):
                if not np.isclose(float(x), float(y), rtol=rtol, atol=atol):
                    return f"{c} row {i}: {x!r} vs {y!r}"
            elif isinstance(x, tuple):
                if len(x) != len(y) or not all(
                        (p is None and q is None) or (p is not None and q is not None and np.isclose(p, q))
                        for p, q in zip(x, y)):
                    return f"{c} row {i}: {x!r} vs {y!r}"
            elif str(x)[:10] != str(y)[:10] if hasattr(x, "year") else x != y:
                return f"{c} row {i}: {x!r} vs {y!r}"
    return None
