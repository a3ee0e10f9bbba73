"""Projection, density clusters and cluster profiles against NumPy and pandas."""

from __future__ import annotations

import os

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trendspan.operators.neighbors import shared_label_distance_sums, silhouette_values
from trendspan.operators.validate import hash_sample, silhouettes
from trendspan.plans import history, models, profiles
from trendspan.schema import NUMERIC_FEATURES
from trendspan.session import checkpoint_root


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def vectors(folder) -> pd.Series:
    table = pd.read_parquet(os.path.join(folder, "video_vectors.parquet"))
    return table.set_index("video_id")["vec"]


@pytest.fixture(scope="module")
def labels(folder) -> pd.Series:
    table = pd.read_parquet(os.path.join(folder, "video_clusters.parquet"))
    return table[table["method"] == "kmeans"].set_index("video_id")["cluster"]


def components(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Loadings (one row for each component, largest one positive) and shares of variance."""
    _, s, axes = np.linalg.svd(x - x.mean(0), full_matrices=False)
    largest = axes[np.arange(len(axes)), np.abs(axes).argmax(1)]
    return axes * np.sign(largest)[:, None], s ** 2 / (s ** 2).sum()


def test_projection_matches_singular_vectors(spark, folder, vectors):
    x = np.stack(vectors.to_numpy())
    axes, share = components(x)
    kept = int((np.cumsum(share) <= 0.95).sum()) + 1
    curve = models.pca_variance_curve(spark, folder).toPandas().sort_values("component")
    assert np.allclose(curve["explained_ratio"], share[:kept])
    assert np.allclose(curve["cumulative"], np.cumsum(share)[:kept])
    scores = {r["video_id"]: r["scores"] for r in models.pca_scores(spark, folder).collect()}
    want = (x - x.mean(0)) @ axes[:kept].T
    assert np.allclose([scores[v] for v in vectors.index], want, atol=1e-6)
    for r in models.pca_top_loadings(spark, folder).collect():
        order = np.argsort(-np.abs(axes[r["component"] - 1]), kind="stable")
        assert order[r["rank"] - 1] == r["dimension"]
        assert np.isclose(axes[r["component"] - 1, r["dimension"]], r["loading"])


def test_density_clusters_match_a_full_distance_matrix(spark, folder, vectors):
    ids = np.array(sorted(vectors.index))
    x = np.stack(vectors[ids].to_numpy())
    apart = np.sqrt(np.stack([((x - row) ** 2).sum(1) for row in x]))
    radius = np.percentile(np.sort(apart, axis=1)[:, 5], 90)
    assert np.isclose(models.suggest_eps(spark, folder).first()["eps"], radius)
    near = apart <= radius
    core = near.sum(1) >= 5
    cluster = np.full(len(ids), -1)
    for seed in np.flatnonzero(core):
        if cluster[seed] >= 0:
            continue
        name, reached = cluster[core].max() + 1, np.zeros(len(ids), bool)
        reached[seed] = True
        while (grown := near[reached].any(0) & core).sum() > reached.sum():
            reached = grown
        cluster[reached] = name
    for i in np.flatnonzero(~core & near[:, core].any(1)):
        cluster[i] = cluster[near[i] & core].min()
    got = {r["video_id"]: (r["cluster"], r["is_core"]) for r in models.dbscan_clusters(spark, folder).collect()}
    assert got == dict(zip(ids, zip(cluster.tolist(), core.tolist(), strict=True), strict=True))


def test_profiles_and_ranks_match_pandas(spark, folder, labels):
    features = history.build_features(spark, folder).toPandas().set_index("video_id")[NUMERIC_FEATURES].astype(float)
    joined = features.join(labels.rename("cluster"), how="inner")
    means = joined.groupby("cluster").mean()
    spread = joined[NUMERIC_FEATURES].std().replace(0, 1).fillna(1)
    z = (means - joined[NUMERIC_FEATURES].mean()) / spread
    got = profiles.profile_clusters(spark, folder).toPandas()
    assert len(got) == means.size
    for column, want in (("mean", means), ("z", z)):
        table = got.pivot(index="cluster", columns="feature", values=column)[NUMERIC_FEATURES]
        assert np.allclose(table.astype(float), want, equal_nan=True)
    ranks = profiles.cluster_feature_ranks(spark, folder).toPandas().pivot(index="cluster", columns="feature", values="rank")
    want = means.round(9).rank(ascending=False, method="min")
    assert np.allclose(ranks[NUMERIC_FEATURES].astype(float), want, equal_nan=True)


def test_exemplars_are_the_members_nearest_each_centroid(spark, folder, vectors, labels):
    got = profiles.cluster_exemplars(spark, folder).toPandas()
    table = pd.DataFrame({"vec": vectors}).join(labels.rename("cluster"), how="inner")
    for cluster, members in table.groupby("cluster"):
        x = np.stack(members["vec"].to_numpy())
        away = np.sqrt(((x - x.mean(0)) ** 2).sum(1))
        want = sorted(zip(away.round(9), members.index, strict=True))[:3]
        mine = got[got["cluster"] == cluster].sort_values("rank")
        assert mine["video_id"].tolist() == [v for _, v in want]
        assert np.allclose(mine["distance"], [d for d, _ in want])


def test_lifecycle_curves_match_pandas(spark, folder, labels):
    rows = history.normalized_trajectories(spark, folder).toPandas().join(labels.rename("cluster"), on="video_id", how="inner")
    rows = rows[rows.groupby("cluster")["hours_in"].transform("max") > 0]
    rows["bin"] = np.maximum(np.ceil(rows["hours_in"] / 12), 1).astype(int) - 1
    want = rows.groupby(["cluster", "bin"])["view_norm"].agg(["mean", "size"]).dropna()
    got = profiles.lifecycle_curves(spark, folder).toPandas().set_index(["cluster", "bin"]).sort_index()
    assert got.index.tolist() == want.index.tolist()
    assert np.allclose(got["mean_view_norm"], want["mean"])
    assert np.allclose(got["hours_center"], got.index.get_level_values("bin") * 12 + 6)
    assert got["rows"].tolist() == want["size"].tolist()


def test_sample_is_the_head_of_the_hash_order(spark):
    rows = spark.range(30_000).select(F.when(F.col("id") < 40, "few").otherwise("many").alias("method"),
                                      F.col("id").cast("string").alias("video_id"))
    got = hash_sample(rows, 500).toPandas().groupby("method")["video_id"].apply(set)
    order = rows.withColumn("h", F.xxhash64("video_id", F.lit(42))).toPandas().sort_values("h")
    assert got["many"] == set(order[order["method"] == "many"]["video_id"][:500])
    assert got["few"] == {str(i) for i in range(40)}


def test_distance_sums_of_scored_videos_over_many_blocks(spark):
    rng = np.random.default_rng(5)
    x, label = rng.normal(size=(300, 3)), rng.integers(0, 3, 300)
    rows = [(str(i), x[i].tolist(), [int(label[i])], [i % 10 == 0]) for i in range(300)]
    points = spark.createDataFrame(rows, "video_id string, vec array<double>, labels array<int>, scored array<boolean>")
    got = shared_label_distance_sums(points, ["m"], block_rows=16).toPandas()
    assert set(got["video_id"]) == {str(i) for i in range(0, 300, 10)}
    for r in got.itertuples():
        others = (label == r.other_label) & (np.arange(300) != int(r.video_id))
        assert r.n == others.sum()
        assert np.isclose(r.dist_sum, np.sqrt(((x[others] - x[int(r.video_id)]) ** 2).sum(1)).sum())


def test_distance_sums_store_no_copies_for_each_block(spark):
    rng = np.random.default_rng(6)
    n, block_rows = 2000, 50
    rows = [(str(i), rng.normal(size=16).tolist(), [i % 3], [True]) for i in range(n)]
    points = spark.createDataFrame(rows, "video_id string, vec array<double>, labels array<int>, scored array<boolean>")
    folders = [Path(str(d)) for d in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def stored() -> dict[Path, int]:
        return {f: f.stat().st_size for d in folders for f in d.rglob("shuffle_*.data")}

    before = stored()
    assert shared_label_distance_sums(points, ["m"], block_rows).count() == 3 * n
    assert sum(size for f, size in stored().items() if f not in before) < 10 * n * 16 * 8


def test_silhouettes_of_many_labelings_keep_few_sums_on_disk(spark):
    rng = np.random.default_rng(7)
    n, methods, k = 600, [f"m{i:02d}" for i in range(12)], 8
    x, label = rng.normal(size=(n, 4)), rng.integers(0, k, (n, len(methods)))
    rows = [(str(i), x[i].tolist(), label[i].tolist(), [i % 7 != 0] * len(methods)) for i in range(n)]
    points = spark.createDataFrame(rows, "video_id string, vec array<double>, labels array<int>, scored array<boolean>")
    folders = [Path(str(d)) for d in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def stored() -> int:
        return sum(f.stat().st_size for d in folders for f in d.rglob("shuffle_*.data"))

    before = stored()
    whole, few = (silhouette_values(points, methods, 50, sums).toPandas().set_index(["method", "video_id"])["s"].sort_index()
                  for sums in (1 << 24, 10_000))
    assert stored() - before < n * len(methods) * k  # a byte for each sum
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    for m, name in enumerate(methods):
        member = label[:, m][:, None] == np.arange(k)
        mean = d @ member / (member.sum(0) - member)
        a, b = mean[member], np.where(member, np.inf, mean).min(1)
        want = {str(i): (b[i] - a[i]) / max(a[i], b[i]) for i in range(n) if i % 7}
        assert whole[name].to_dict() == pytest.approx(want) and few[name].to_dict() == pytest.approx(want)


def test_silhouettes_leave_one_table(spark):
    folder = Path(checkpoint_root(spark)) / "trendspan"
    before = set(folder.glob("*"))
    points = spark.createDataFrame([(f"v{i}", [float(i % 2 * 9), i / 10]) for i in range(8)], "video_id string, vec array<double>")
    labels = points.selectExpr("'halves' as method", "video_id", "cast(vec[0] as int) as cluster")
    assert silhouettes(points, labels).first()["silhouette"] > 0.9
    assert len(set(folder.glob("*")) - before) == 1
