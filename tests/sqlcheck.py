"""Compare a Spark result with a DuckDB statement over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_tables(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list]:
    return list(df.columns), _rows(tuple(r) for r in df.collect())


def duckdb_rows(con, sql: str) -> tuple[list[str], list]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, _rows(cur.fetchall())


def compare(spark_df, con, sql: str) -> str | None:
    """None when equal; otherwise a short description of the first difference."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(con, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    if len(s_rows) != len(d_rows):
        extra = [r for r in s_rows if r not in d_rows][:3]
        missing = [r for r in d_rows if r not in s_rows][:3]
        return f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}; extra {extra}; missing {missing}"
    for a, b in zip(s_rows, d_rows):
        if not _close(a, b):
            return f"rows differ: spark {a} vs sql {b}"
    return None
