"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def data_root(scale: str) -> str:
    """Folder of one test scale (``sf0.01``, ``odd`` ...) under TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat() if not hasattr(v, "hour") else pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_normalise_value(x) for x in v)
    if hasattr(v, "tolist"):
        return _normalise_value(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_normalise_value(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6e}")
                 for v in row)


def _close(a, b, rtol, atol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str],
                rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same columns, same row count and equal rows after sorting on ``key``."""
    got = spark_df.toPandas()
    expected = expected.copy()
    for field in spark_df.schema.fields:
        if field.dataType.typeName() == "date" and field.name in expected.columns:
            expected[field.name] = [None if pd.isna(v) else pd.Timestamp(v).date()
                                    for v in expected[field.name]]
    assert list(got.columns) == list(expected.columns), (list(got.columns),
                                                         list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    kidx = [cols.index(k) for k in key]
    g = sorted(_rows(got), key=lambda r: _sort_key([r[i] for i in kidx] + list(r)))
    e = sorted(_rows(expected), key=lambda r: _sort_key([r[i] for i in kidx] + list(r)))
    bad = []
    for rg, re_ in zip(g, e):
        if not all(_close(a, b, rtol, atol) for a, b in zip(rg, re_)):
            bad.append((rg, re_))
    assert not bad, f"{len(bad)} rows differ; first: {bad[:3]}"
