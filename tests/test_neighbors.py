"""Near vectors by cells: the same results as comparing every pair, with far fewer comparisons."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from trendspan.operators.neighbors import k_smallest
from trendspan.session import checkpoint_root


def clustered(n: int, groups: int, seed: int = 0) -> np.ndarray:
    """Vectors around well separated centres, every tenth one repeated."""
    rng = np.random.default_rng(seed)
    x = np.round(rng.normal(0, 1, (n, 4)) + 100 * rng.random((groups, 4))[np.arange(n) % groups], 1)
    x[5::10] = x[:len(x[5::10])]
    return x


def table(spark, x: np.ndarray):
    return spark.createDataFrame([(f"v{i:05d}", r.tolist()) for i, r in enumerate(x)], "video_id string, vec array<double>")


def all_distances(x: np.ndarray) -> np.ndarray:
    return np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))


@pytest.mark.parametrize("n", [0, 1, 3, 700])
def test_nearest_equal_brute_force(spark, n):
    x, k = clustered(n, 7), 5
    got = {(r["video_id"], r["rank"]): (r["neighbor"], r["distance"]) for r in k_smallest(table(spark, x), k, cell_rows=40).collect()}
    d = all_distances(x) if n else np.zeros((0, 0))
    want = {}
    for i in range(n):
        order = [j for j in np.lexsort((np.arange(n), d[i])) if j != i][:k]
        want |= {(f"v{i:05d}", r): (f"v{j:05d}", pytest.approx(d[i, j])) for r, j in enumerate(order, 1)}
    assert got == want


def test_few_copies_at_a_time_give_the_same(spark):
    points = table(spark, clustered(700, 7))
    whole, few = (sorted(k_smallest(points, 5, cell_rows=40, round_rows=n).collect()) for n in (1 << 22, 300))
    assert whole == few and len(few) == 3500


def test_written_rows_do_not_grow_with_the_cells(spark):
    n, k, folder = 3000, 5, Path(checkpoint_root(spark)) / "trendspan"
    points = table(spark, np.random.default_rng(2).random((n, 8)))  # every vector is near to most cells
    before = set(folder.rglob("*.parquet"))
    assert k_smallest(points, k, cell_rows=40).count() == k * n
    assert sum(pq.read_metadata(f).num_rows for f in set(folder.rglob("*.parquet")) - before if f.is_file()) <= (k + 2) * n
