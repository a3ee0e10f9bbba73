"""Model matrix against a pandas / NumPy statement of the preprocessing steps."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trendspan.operators.features import build_features
from trendspan.operators.ordering import between, order_statistics
from trendspan.schema import (BINARY_FEATURES, CATEGORICAL_FEATURES, ROBUST_FEATURES,
                              SIGNED_LOG_FEATURES, STANDARD_FEATURES)


def expected_matrix(feats: pd.DataFrame) -> dict[str, np.ndarray]:
    """The steps in order, each fitted on the output of the one before."""
    df = feats.copy()
    keep = [c for c in ROBUST_FEATURES + STANDARD_FEATURES + BINARY_FEATURES + CATEGORICAL_FEATURES
            if df[c].notna().any()]
    robust = [c for c in ROBUST_FEATURES if c in keep]
    standard = [c for c in STANDARD_FEATURES if c in keep]
    binary = [c for c in BINARY_FEATURES if c in keep]
    cats = [c for c in CATEGORICAL_FEATURES if c in keep]
    num = robust + standard
    for c in num:
        df[c] = df[c].astype(float)
    for c in SIGNED_LOG_FEATURES:
        if c in num:
            df[c] = np.sign(df[c]) * np.log1p(np.abs(df[c]))
    for c in num:
        vals = df[c].dropna().to_numpy()
        if len(vals):
            lo, hi = np.percentile(vals, [1, 99])
            if hi > lo:
                df[c] = df[c].where(df[c].isna(), df[c].clip(lo, hi))
    for c in num:
        med = np.nanmedian(df[c].to_numpy()) if df[c].notna().any() else 0.0
        df[c] = df[c].fillna(med)
    for c in binary:
        df[c] = df[c].astype(float).fillna(0.0)
    for c in cats:
        df[c] = df[c].astype(object).where(df[c].notna(), "unknown")
    df = df[np.isfinite(df[num].to_numpy()).all(axis=1)]
    cols = []
    for c in robust:
        q1, q2, q3 = np.percentile(df[c], [25, 50, 75])
        cols.append((df[c] - q2) / ((q3 - q1) or 1.0))
    for c in standard:
        sd = df[c].std(ddof=0)
        cols.append((df[c] - df[c].mean()) / (sd or 1.0))
    cols += [df[c] for c in binary]
    for c in cats:
        for v in sorted(df[c].unique()):
            cols.append((df[c] == v).astype(float))
    mat = np.column_stack([np.asarray(x, dtype=float) for x in cols])
    return dict(zip(df["video_id"], mat))


@pytest.mark.parametrize("accuracy", [4, 100, 100_000])
def test_order_statistics_match_sorted_values(spark, accuracy):
    # Ties, nulls, a constant, a single value and an empty column; coarse sketches force wider brackets.
    rng = np.random.default_rng(3)
    n = 3000
    table = pd.DataFrame({"wide": rng.normal(size=n), "tied": rng.integers(0, 4, n).astype(float), "same": np.ones(n)})
    rows = [(*map(float, r), 5.0 if i == 7 else None, None, float(r[0]) if i % 3 else None) for i, r in enumerate(table.to_numpy())]
    df = spark.createDataFrame(rows, "wide double, tied double, same double, one double, none double, gaps double").repartition(5)
    probs = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    got = order_statistics(df, df.columns, probs, accuracy)
    assert "none" not in got
    for i, c in enumerate(df.columns):
        if c != "none":
            want = np.percentile([r[i] for r in rows if r[i] is not None], [100 * p for p in probs])
            assert np.allclose([between(*q) for q in got[c]], want, atol=1e-12), c


def test_order_statistics_merge_one_small_sketch_for_each_column(spark, monkeypatch):
    df = spark.range(20_000).select((F.xxhash64("id") / 2.0 ** 40).alias("x"), F.col("id").cast("double").alias("y"))
    made, sketch = [], F.percentile_approx
    monkeypatch.setattr(F, "percentile_approx", lambda c, probs, accuracy: made.append((c, accuracy)) or sketch(c, probs, accuracy))
    got = order_statistics(df, ["x", "y"], [0.01, 0.5, 0.99])
    x = np.sort(df.toPandas()["x"])
    assert got["x"][1] == (x[9_999], x[10_000], 0.5) and got["y"][1] == (9_999.0, 10_000.0, 0.5)
    assert sorted(c for c, _ in made) == ["x", "y"] and all(accuracy <= 10_000 for _, accuracy in made)
