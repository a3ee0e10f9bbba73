"""Edge cases with results derived by hand: names, validity indices, histogram edges, tags."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from trendspan.functions.columns import clean_each_tag
from trendspan.operators import profile as R
from trendspan.operators import validate as V
from trendspan.plans.history import upsert_snapshot_backfill


def test_every_cluster_gets_a_name_when_all_matching_names_are_used(spark):
    # eight clusters with the same profile: the first takes the matching name, the others unused ones in order
    profile = spark.createDataFrame([(c, f, 0.0) for c in range(8) for f in R.RULE_FEATURES],
                                    "cluster int, feature string, z double")
    sizes = spark.createDataFrame([(c, 100 - c) for c in range(8)], "cluster int, n_videos long")
    names = {r["cluster"]: r["archetype"] for r in R.name_clusters(profile, sizes).collect()}
    assert len(names) == 8 and None not in names.values()
    assert sorted(names[c] for c in range(6)) == sorted(R.ARCHETYPES)
    assert names[6] == names[7] == "Edge case"


def test_one_shared_video_agrees(spark):
    a = spark.createDataFrame([("v", 1)], "video_id string, la int")
    r = V.adjusted_rand_index(a, a.withColumnRenamed("la", "lb")).first()
    assert (r["ari"], r["n"]) == (1.0, 1)


def test_noise_alone_scores_null(spark):
    points = spark.createDataFrame([("a", [0.0]), ("b", [1.0]), ("c", [5.0])], "video_id string, vec array<double>")
    labels = spark.createDataFrame([("x", v, -1) for v in "abc"] + [("y", "a", 0), ("y", "b", 0), ("y", "c", 1)],
                                   "method string, video_id string, cluster int")
    got = {r["method"]: r["silhouette"] for r in V.silhouettes(points, labels).collect()}
    assert got["x"] is None
    assert math.isclose(got["y"], ((5 - 1) / 5 + (4 - 1) / 4 + 0) / 3)


def test_coincident_centroids_with_spread_are_infinitely_alike(spark):
    points = spark.createDataFrame([("a", [-1.0]), ("b", [1.0]), ("c", [-2.0]), ("d", [2.0])], "video_id string, vec array<double>")
    labels = spark.createDataFrame([("m", "a", 0), ("m", "b", 0), ("m", "c", 1), ("m", "d", 1)],
                                   "method string, video_id string, cluster int")
    assert V.davies_bouldin(points, labels, 1).first()["davies_bouldin"] == math.inf


def test_tags_are_cleaned_one_by_one(spark):
    # made-up tag texts
    given = {'"a"|b""|[NONE]|c "d"': 'a|b|c "d', "[none]": "", None: None, "a||A": "a||A", ' "x"|"': ' "x|'}
    df = spark.createDataFrame([(k,) for k in given], "t string")
    for r in df.select("t", clean_each_tag(F.col("t")).alias("c")).collect():
        assert r["c"] == given[r["t"]]


def test_backfill_is_cut_without_gathering_every_number(spark, sf001, monkeypatch):
    frame = type(spark.range(0))
    quantile = frame.approxQuantile

    def bounded(self, col, probabilities, error):
        assert error > 0, "an exact quantile gathers every value on the driver"
        return quantile(self, col, probabilities, error)

    monkeypatch.setattr(frame, "approxQuantile", bounded)
    rows = upsert_snapshot_backfill(spark, sf001)
    assert rows.count() == rows.select("video_id", "snapshot_ts").distinct().count() > 0
