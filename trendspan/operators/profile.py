"""Cluster profiles: sizes, feature z-scores, names, centroids, exemplars, curves.

Per-cluster statistics are computed in wide form (one aggregate per feature
in one ``groupBy``), so rows are never multiplied by the feature count; only
the small per-cluster results are unpivoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspan.operators.labels import ARCHETYPES
from trendspan.operators.snapshots import normalized_trajectories

#: Archetype naming rules: name -> test on the cluster's z-scores (NULL fails).
NAME_RULES: dict[str, callable] = {
    "Drumbeat": lambda z: z["returned_count"] > 1.5,
    "Marathon": lambda z: z["chart_presence_ratio"] > 1.0,
    "Beloved": lambda z: z["mean_like_view_ratio"] > 1.0,
    "Firework": lambda z: (z["peak_views_per_hour"] > 0.4) | (z["half_life_hours"] > 0.4),
    "Flash": lambda z: (z["chart_presence_ratio"] < -0.2) & (z["days_observed_on_chart"] < -0.1),
    "Standard": lambda z: F.lit(True),
}
RULE_FEATURES = ["returned_count", "chart_presence_ratio", "mean_like_view_ratio",
                 "peak_views_per_hour", "half_life_hours", "days_observed_on_chart"]


def cluster_sizes(labels: DataFrame, group: list[str]) -> DataFrame:
    """Members and share of each cluster within ``group`` (e.g. per method)."""
    counts = labels.groupBy(*group, "cluster").agg(F.count(F.lit(1)).alias("n_videos"))
    share = F.col("n_videos") / F.sum("n_videos").over(Window.partitionBy(*group))
    return counts.withColumn("share", share)


def profile_clusters(features: DataFrame, labels: DataFrame, numeric: list[str]) -> DataFrame:
    """``(cluster, feature, mean, z)`` from raw features of labelled videos.

    ``z = (cluster mean - overall mean) / overall sample deviation``, a zero or
    NULL deviation replaced by 1; NULLs are skipped.
    """
    joined = features.join(labels.select("video_id", "cluster"), "video_id")
    per_cluster = joined.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in numeric])
    overall = joined.agg(*[F.avg(c).alias(f"m_{c}") for c in numeric],
                         *[F.stddev_samp(c).alias(f"s_{c}") for c in numeric])
    long_means = per_cluster.unpivot(["cluster"], numeric, "feature", "mean")
    stats = overall.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("_m"), F.col(f"s_{c}").alias("_s"))
        for c in numeric])).alias("_x")).select("_x.*")
    # One row per feature: broadcast.
    joined_stats = long_means.join(F.broadcast(stats), "feature")
    sd = F.when(F.col("_s").isNull() | (F.col("_s") == 0), F.lit(1.0)).otherwise(F.col("_s"))
    return joined_stats.select(
        F.col("cluster").cast("int"), "feature", F.col("mean").cast("double"),
        ((F.col("mean") - F.col("_m")) / sd).alias("z"))


def name_clusters(profile: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(cluster, archetype)`` by the naming rules, largest cluster first.

    The greedy walk is an ``aggregate`` fold over the k clusters sorted by
    size (ties by cluster); k is the number of clusters, so the fold works on
    one small array.
    """
    z = profile.groupBy("cluster").pivot("feature", RULE_FEATURES).agg(F.first("z"))
    rows = sizes.select("cluster", "n_videos").join(z, "cluster", "left")
    zc = {c: F.col(c) for c in RULE_FEATURES}
    tests = F.array(*[F.coalesce(rule(zc), F.lit(False)) for rule in NAME_RULES.values()])
    ordered = rows.select(F.struct(
        (-F.col("n_videos")).alias("k1"), F.col("cluster").alias("k2"), tests.alias("tests")).alias("r"))
    collected = ordered.agg(F.array_sort(F.collect_list("r")).alias("rs"))
    names = F.array(*[F.lit(n) for n in ARCHETYPES])

    def step(state: Column, r: Column) -> Column:
        used = state.getField("used")
        matching = F.filter(F.sequence(F.lit(1), F.lit(len(ARCHETYPES))),
                            lambda i: F.element_at(r.getField("tests"), i)
                            & ~F.array_contains(used, F.element_at(names, i)))
        unused = F.filter(names, lambda n: ~F.array_contains(used, n))
        pick = F.coalesce(F.try_element_at(names, F.try_element_at(matching, F.lit(1))),
                          F.try_element_at(unused, F.lit(1)), F.lit("Edge case"))
        return F.struct(
            F.array_union(used, F.array(pick)).alias("used"),
            F.array_union(state.getField("out"),
                          F.array(F.struct(r.getField("k2").alias("cluster"), pick.alias("archetype")))).alias("out"))

    init = F.struct(F.array().cast("array<string>").alias("used"),
                    F.array().cast("array<struct<cluster:int,archetype:string>>").alias("out"))
    folded = collected.select(F.aggregate("rs", init, step).getField("out").alias("out"))
    return folded.select(F.explode("out").alias("x")).select("x.cluster", "x.archetype")


def dimension_of(vectors: DataFrame, col: str = "vec") -> int:
    """Length of the model vectors (read from one row)."""
    row = vectors.select(F.size(col).alias("d")).first()
    return int(row["d"]) if row else 0


def mean_vector(col: str, d: int) -> list[Column]:
    """Element-wise means of an array column as ``d`` aggregates (partial-aggregated)."""
    return [F.avg(F.col(col)[i]).alias(f"_m{i}") for i in range(d)]


def cluster_centroids(vectors: DataFrame, labels: DataFrame, group: list[str], d: int) -> DataFrame:
    """``(group..., cluster, n, centroid)``: members and element-wise mean vector."""
    joined = vectors.join(labels, "video_id")
    agg = joined.groupBy(*group, "cluster").agg(F.count(F.lit(1)).alias("n"), *mean_vector("vec", d))
    return agg.select(*group, "cluster", "n", F.array(*[F.col(f"_m{i}") for i in range(d)]).alias("centroid"))


def euclidean(a: Column, b: Column) -> Column:
    """Euclidean distance of two equal-length arrays, as a native fold."""
    sq = F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)
    return F.sqrt(sq)


def nearest_centroid(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    """``(video_id, cluster, distance)`` of the nearest centroid; ties go to the lowest cluster.

    There is one centroid for each cluster, so all of them travel as one array.
    """
    every = F.broadcast(centroids.agg(F.collect_list(F.struct("cluster", "centroid")).alias("_c")).withColumn("_one", F.lit(1)))
    near = F.array_min(F.transform("_c", lambda c: F.struct(
        euclidean(F.col("vec"), c["centroid"]).alias("distance"), c["cluster"].alias("cluster"))))
    placed = vectors.withColumn("_one", F.lit(1)).join(every, "_one").select("video_id", near.alias("_n"))
    return placed.select("video_id", "_n.cluster", "_n.distance")


def cluster_exemplars(vectors: DataFrame, labels: DataFrame, firsts: DataFrame, d: int,
                      n: int = 3, title_chars: int = 80) -> DataFrame:
    """The ``n`` members nearest each centroid, with first title (cut) and channel.

    Centroids (one row per cluster) are broadcast to the members.
    """
    cents = cluster_centroids(vectors, labels, [], d).select("cluster", "centroid")
    members = vectors.join(labels, "video_id").join(F.broadcast(cents), "cluster")
    dist = members.select("cluster", "video_id", euclidean(F.col("vec"), F.col("centroid")).alias("distance"))
    w = Window.partitionBy("cluster").orderBy(F.col("distance").asc(), F.col("video_id").asc())
    top = dist.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    title = F.col("title")
    cut = F.when(F.char_length(title) > title_chars,
                 F.concat(F.substring(title, 1, title_chars), F.lit("..."))).otherwise(title)
    out = top.join(firsts.select("video_id", "title", "channel_title"), "video_id", "left")
    return out.select(F.col("cluster").cast("int"), "rank", "video_id", "distance",
                      cut.alias("title"), "channel_title")


def lifecycle_curves(snaps: DataFrame, labels: DataFrame, bin_hours: int = 12) -> DataFrame:
    """Mean normalised views per cluster and right-closed bin since first appearance."""
    traj = normalized_trajectories(snaps).join(labels.select("video_id", "cluster"), "video_id")
    active = traj.groupBy("cluster").agg(F.max("hours_in").alias("_span")).where(F.col("_span") > 0)
    b = (F.greatest(F.ceil(F.col("hours_in") / bin_hours), F.lit(1)) - 1).cast("int")
    rows = traj.join(F.broadcast(active.select("cluster")), "cluster", "left_semi").withColumn("bin", b)
    agg = rows.groupBy("cluster", "bin").agg(
        F.avg("view_norm").alias("mean_view_norm"), F.count(F.lit(1)).alias("rows"),
        F.count("view_norm").alias("_nn"))
    return agg.where(F.col("_nn") > 0).select(
        F.col("cluster").cast("int"), "bin", (F.col("bin") * bin_hours + bin_hours / 2).cast("double").alias("hours_center"),
        "mean_view_norm", "rows")


def cluster_feature_ranks(profile: DataFrame) -> DataFrame:
    """Rank of each cluster's mean per feature (1 is highest; ties share, next skips)."""
    means = profile.where(F.col("mean").isNotNull())
    w = Window.partitionBy("feature").orderBy(F.col("mean").desc())
    return means.select("feature", "cluster", "mean", F.rank().over(w).cast("int").alias("rank"))


def archetype_share(snaps: DataFrame, archetypes: DataFrame) -> DataFrame:
    """Per calendar week (Monday 00:00 UTC) and archetype: charting videos and share."""
    rows = (snaps.where(F.col("snapshot_ts").isNotNull() & F.col("video_id").isNotNull())
            .select("video_id", F.date_trunc("week", "snapshot_ts").alias("week"))
            .join(archetypes.select("video_id", "archetype"), "video_id")
            .dropDuplicates(["week", "video_id"]))
    counts = rows.groupBy("week", "archetype").agg(F.count(F.lit(1)).alias("videos"))
    share = F.col("videos") / F.sum("videos").over(Window.partitionBy("week"))
    return counts.select("week", "archetype", "videos", share.alias("share"))
