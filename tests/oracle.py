"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("wine_reviews", "variety_scores", "score_classes", "stop_words",
          "documents", "labels", "embeddings")


def duckdb_frame(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value, digits):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if hasattr(value, "isoformat"):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, (int, float, np.integer, np.floating)):
        # Null numbers reach pandas as NaN on one side and NA on the other.
        if math.isnan(value):
            return None
        return round(float(value), digits) + 0.0
    return value


def rows_of(frame: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=repr)


def assert_matches_sql(df, sql: str, source_dir: str, digits: int = 6) -> None:
    """Spark result equals the DuckDB result as a multiset of rows (same columns, same order)."""
    got = df.toPandas()
    want = duckdb_frame(sql, source_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got, digits), rows_of(want, digits)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
