"""Agreement of clusterings, numbers kept from the last run and the quality of maps, against plain NumPy."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from trendspan.plans import models

VECTORS = "video_id string, vec array<double>"


def rand_index(a, b) -> float:
    pairs = list(itertools.combinations(range(len(a)), 2))
    in_a, in_b = (np.array([x[i] == x[j] for i, j in pairs], float) for x in (a, b))
    expected = in_a.sum() * in_b.sum() / len(pairs)
    return ((in_a * in_b).sum() - expected) / ((in_a.sum() + in_b.sum()) / 2 - expected)


def lloyd(x: np.ndarray, k: int) -> np.ndarray:
    """The best of ten starts at equal steps through the distinct vectors."""
    firsts = x[np.sort(np.unique(x, axis=0, return_index=True)[1])]
    found = []
    for s in range(10):
        centers, labels = firsts[[(10 * i + s) * len(firsts) // (10 * k) for i in range(k)]], None
        while True:
            far = ((x[:, None] - centers) ** 2).sum(2)
            if labels is not None and (far.argmin(1) == labels).all():
                break
            labels = far.argmin(1)
            centers = np.array([x[labels == c].mean(0) if (labels == c).any() else centers[c] for c in range(k)])
        found.append((far.min(1).sum(), s, labels))
    return min(found, key=lambda f: f[:2])[2]


def test_neighbour_map_keeps_more_neighbours_than_components(spark):
    report = models.map_quality_report(spark, os.path.join(data_root(), "sf0.01"))
    whole = report.agg(*[(F.sum(F.col("videos") * F.col(c)) / F.sum("videos")).alias(c) for c in ("pca_kept", "neighbor_kept")]).first()
    assert whole["neighbor_kept"] >= whole["pca_kept"]
