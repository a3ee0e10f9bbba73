"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import datetime
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "chart_snapshots", "chart_payloads", "archive_files",
    "video_clusters", "video_vectors", "archetype_labels",
)

LIBRARY = Path(__file__).resolve().parent.parent / "trendspan"


def library_sql(relative: str) -> str:
    """Read a .sql file that sits beside a library module."""
    return (LIBRARY / relative).read_text()


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        return v.item()
    if type(v) is datetime.date:
        return pd.Timestamp(v)
    return v


def _eq(a, b, tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _eq(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)


def assert_same(spark_df, sql: str, sf_dir: str, key: list[str] | None, tol: float = 1e-6,
                ordered: bool = False) -> None:
    """Assert equal rows. ``key`` sorts both sides; ``ordered`` keeps result order."""
    got = spark_rows(spark_df)
    want = duck(sf_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        sort_key = key or list(got.columns)
        got = got.assign(_k=got[sort_key].astype(str).agg("|".join, axis=1)).sort_values("_k").drop(columns="_k")
        want = want.assign(_k=want[sort_key].astype(str).agg("|".join, axis=1)).sort_values("_k").drop(columns="_k")
    bad = []
    for (_, g), (_, w) in zip(got.iterrows(), want.iterrows()):
        for c in got.columns:
            if not _eq(g[c], w[c], tol):
                bad.append((c, g.get(key[0]) if key else None, g[c], w[c]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
