"""Cluster validity: adjusted Rand index, crosstab, Calinski-Harabasz, Davies-Bouldin.

Each works on ``(video_id, cluster)`` labels (plus a ``method`` column where
several labelings are scored at once) joined to vectors by key. Centroids
are one row per cluster, so they are broadcast back to the members.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspan.operators.neighbors import silhouette_values
from trendspan.operators.profile import euclidean, mean_vector
from trendspan.session import stages_removed


def sq(x: Column, y: Column) -> Column:
    """Squared Euclidean distance of two arrays."""
    return F.pow(euclidean(x, y), 2)


def _choose2(c: Column) -> Column:
    x = c.cast("double")
    return x * (x - 1) / 2


def adjusted_rand_index(a: DataFrame, b: DataFrame, col_a: str = "la", col_b: str = "lb") -> DataFrame:
    """ARI of two labelings ``(video_id, col_a)`` and ``(video_id, col_b)`` on shared videos.

    One row: ``ari``, ``n``. Sums are doubles, since products of pair counts
    overflow a long. A zero denominator (identical trivial partitions, or one
    shared video) gives 1.
    """
    joined = a.select("video_id", col_a).join(b.select("video_id", col_b), "video_id")
    cells = joined.groupBy(col_a, col_b).agg(F.count(F.lit(1)).alias("nij"))
    rows = cells.groupBy(col_a).agg(F.sum("nij").alias("ai"))
    cols = cells.groupBy(col_b).agg(F.sum("nij").alias("bj"))
    i_sum = cells.agg(F.sum(_choose2(F.col("nij"))).alias("I"), F.sum("nij").alias("n"))
    a_sum = rows.agg(F.sum(_choose2(F.col("ai"))).alias("A"))
    b_sum = cols.agg(F.sum(_choose2(F.col("bj"))).alias("B"))
    key = "_one"
    parts = [x.withColumn(key, F.lit(1)) for x in (i_sum, a_sum, b_sum)]
    t = parts[0].join(parts[1], key).join(parts[2], key)
    return t.select(_rand_index().alias("ari"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def _rand_index() -> Column:
    """The index from pairs together in both labelings (``I``), in each (``A``, ``B``) and the videos ``n``."""
    e = F.try_divide(F.col("A") * F.col("B"), _choose2(F.col("n")))
    den = (F.col("A") + F.col("B")) / 2 - e
    return F.when((F.col("n") < 2) | (den == 0), F.lit(1.0)).otherwise((F.col("I") - e) / den)


def grouped_rand_index(rows: DataFrame, group: str, col_a: str, col_b: str) -> DataFrame:
    """``(group, ari)``: the adjusted Rand index of two label columns within each group."""
    cells = rows.groupBy(group, col_a, col_b).agg(F.count(F.lit(1)).alias("nij"))

    def pairs(col: str, name: str) -> DataFrame:
        return (cells.groupBy(group, col).agg(F.sum("nij").alias("size")).groupBy(group)
                .agg(F.sum(_choose2(F.col("size"))).alias(name)))

    both = cells.groupBy(group).agg(F.sum(_choose2(F.col("nij"))).alias("I"), F.sum("nij").alias("n"))
    return both.join(pairs(col_a, "A"), group).join(pairs(col_b, "B"), group).select(group, _rand_index().alias("ari"))


def label_crosstab(truth: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of (truth, cluster) with margins: NULL cluster, NULL truth, both NULL."""
    joined = truth.select("video_id", F.col("archetype").alias("truth")).join(
        labels.select("video_id", "cluster"), "video_id")
    return joined.cube("truth", "cluster").agg(F.count(F.lit(1)).alias("count")) \
        .select("truth", F.col("cluster").cast("int"), "count")


def calinski_harabasz(vectors: DataFrame, labels: DataFrame, d: int) -> DataFrame:
    """Per method: inertia W, Calinski-Harabasz index, k and n.

    ``labels`` is ``(method, video_id, cluster)``. Two passes: centroids and
    overall means first (broadcast), then squared distances to them.
    """
    joined = vectors.join(labels, "video_id")
    cents = joined.groupBy("method", "cluster").agg(F.count(F.lit(1)).alias("nc"), *mean_vector("vec", d))
    cents = cents.select("method", "cluster", "nc", F.array(*[F.col(f"_m{i}") for i in range(d)]).alias("mu_c"))
    overall = joined.groupBy("method").agg(F.count(F.lit(1)).alias("n"), *mean_vector("vec", d))
    overall = overall.select("method", "n", F.array(*[F.col(f"_m{i}") for i in range(d)]).alias("mu"))
    within = (joined.join(F.broadcast(cents), ["method", "cluster"])
              .groupBy("method").agg(F.sum(sq(F.col("vec"), F.col("mu_c"))).alias("W")))
    between = (cents.join(F.broadcast(overall), "method")
               .groupBy("method").agg(F.sum(F.col("nc") * sq(F.col("mu_c"), F.col("mu"))).alias("B"),
                                      F.count(F.lit(1)).alias("k")))
    t = within.join(between, "method").join(overall.select("method", "n"), "method")
    k, n = F.col("k"), F.col("n")
    index = (F.when((k < 2) | (n == k), F.lit(None).cast("double"))
             .when(F.col("W") == 0, F.lit(1.0))
             .otherwise((F.col("B") / (k - 1)) / (F.col("W") / (n - k))))
    return t.select("method", F.col("W").alias("inertia"), index.alias("calinski_harabasz"),
                    k.cast("int").alias("k"), n.cast("bigint").alias("n"))


def davies_bouldin(vectors: DataFrame, labels: DataFrame, d: int) -> DataFrame:
    """Per method: mean over clusters of the worst (s_i + s_j) / distance(c_i, c_j).

    The k x k comparison runs inside one row per method, over the array of
    its k centroids. Clusters without spread contribute 0, others with the same
    centroid infinity. NULL below 2 clusters.
    """
    joined = vectors.join(labels, "video_id")
    cents = joined.groupBy("method", "cluster").agg(*mean_vector("vec", d))
    cents = cents.select("method", "cluster", F.array(*[F.col(f"_m{i}") for i in range(d)]).alias("c"))
    spread = (joined.join(F.broadcast(cents), ["method", "cluster"])
              .groupBy("method", "cluster").agg(F.avg(euclidean(F.col("vec"), F.col("c"))).alias("s")))
    per = cents.join(spread, ["method", "cluster"]).groupBy("method").agg(
        F.collect_list(F.struct("cluster", "c", "s")).alias("cl"))

    def worst(x: Column) -> Column:
        others = F.filter(F.col("cl"), lambda y: y.getField("cluster") != x.getField("cluster"))

        def ratio(y: Column) -> Column:
            spread, apart = x.getField("s") + y.getField("s"), euclidean(x.getField("c"), y.getField("c"))
            return F.when(spread == 0, F.lit(0.0)).when(apart == 0, F.lit(float("inf"))).otherwise(spread / apart)

        ratios = F.transform(others, ratio)
        return F.array_max(ratios)

    scores = F.transform(F.col("cl"), worst)
    mean = F.aggregate(scores, F.lit(0.0), lambda acc, v: acc + v) / F.size(scores)
    return per.select("method", F.when(F.size("cl") >= 2, mean).alias("davies_bouldin"))


def hash_sample(labels: DataFrame, size: int, seed: int = 42, group: str = "method") -> DataFrame:
    """Up to ``size`` rows per ``group``, uniform by a seeded hash of ``video_id``.

    The hash order is a random permutation that does not depend on
    partitioning, and the sample is its first ``size`` rows. Rows whose hash is
    far above the place where the sample must end (by ten standard deviations)
    are left out before the ranking, so its tasks hold little more than ``size`` rows.
    """
    h = F.xxhash64(F.col("video_id"), F.lit(seed))
    held = labels.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))  # one row for each group
    enough = (size + 10 * math.sqrt(size) + 100) / F.col("_n")
    near = labels.join(F.broadcast(held), group).where(h / F.lit(2.0 ** 64) + 0.5 <= enough)
    w = Window.partitionBy(group).orderBy(h, "video_id")
    return (near.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= size)
            .select(*labels.columns))


def _silhouettes_of(points: DataFrame, labels: DataFrame, methods: list[str], left: DataFrame | None) -> DataFrame:
    """Per method and scored video: its silhouette ``s`` against all labelled videos."""
    marked = labels.withColumn("_s", F.lit(True)) if left is None else labels.join(
        left.select("method", "video_id", F.lit(True).alias("_s")).distinct(), ["method", "video_id"], "left")
    wide = (marked.groupBy("video_id").pivot("method", methods)
            .agg(F.first("cluster").alias("c"), F.first("_s").alias("s")))
    pts = points.select("video_id", "vec").join(wide, "video_id").select(
        "video_id", "vec",
        F.array(*[F.coalesce(F.col(f"{m}_c"), F.lit(-2)) for m in methods]).alias("labels"),
        F.array(*[F.coalesce(F.col(f"{m}_s"), F.lit(False)) for m in methods]).alias("scored"))
    with stages_removed(points.sparkSession) as keep:
        values = silhouette_values(pts, methods)
        keep(values)
    return values


def silhouettes(points: DataFrame, labels: DataFrame, left: DataFrame | None = None,
                drop_noise: bool = True) -> DataFrame:
    """Per method: mean silhouette and scored videos (NULL below two clusters).

    ``labels``: ``(method, video_id, cluster)``; noise (-1) of any method is
    left out; a method with noise alone has a NULL score. ``left`` (``method, video_id``) restricts which videos are
    scored; each is still compared with every labelled video. All methods
    share one pass of the distance kernel.
    """
    lab = labels.where(F.col("cluster") != -1) if drop_noise else labels
    methods = sorted(r["method"] for r in lab.select("method").distinct().collect())
    k = labels.groupBy("method").agg(F.count_distinct(F.when(F.col("cluster") != -1, F.col("cluster")) if drop_noise
                                                      else F.col("cluster")).alias("_k"))
    if not methods:
        return k.select("method", F.lit(None).cast("double").alias("silhouette"), F.lit(0).cast("bigint").alias("n"))
    vals = _silhouettes_of(points, lab, methods, left)
    scored = vals.groupBy("method").agg(F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("n"))
    out = k.join(scored, "method", "left")
    return out.select("method", F.when(F.col("_k") >= 2, F.col("silhouette")).alias("silhouette"),
                      F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


#: Poisson(1) cumulative probabilities P(X <= j), j = 0..9: the draw is the
#: number of these a uniform value exceeds.
POISSON1_CDF = [0.36787944117144233, 0.7357588823428847, 0.9196986029286058, 0.9810118431238462,
                0.9963401531726563, 0.9994058151824183, 0.9999167588507092, 0.9999898508009807,
                0.9999988747604731, 0.9999998874797402]


def poisson_weight(key: Column, replicate: Column, seed: int) -> Column:
    """A Poisson(1) draw for one (row, replicate) from a seeded 64-bit hash."""
    u = (F.xxhash64(key, replicate, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
         / float(1 << 53))
    w = F.lit(0)
    for p in POISSON1_CDF:
        w = w + (u > F.lit(p)).cast("int")
    return w


def bootstrap_mean(values: DataFrame, value_col: str, group: list[str], replicates: int = 100,
                   seed: int = 42) -> DataFrame:
    """Poisson bootstrap of the mean of ``value_col`` per ``group``.

    Replicate r weights every row by an independent Poisson(1) draw, the
    streaming form of resampling with replacement. Replicates are generated
    inside each partition and reduced by a partial-aggregated ``groupBy``, so
    no resample is ever materialised. Returns per group: the full-data
    ``estimate``, the ``mean`` and sample ``std`` over replicates, the 2.5%
    and 97.5% replicate quantiles, ``replicates`` and ``n``.
    """
    reps = values.select(*group, "video_id", F.col(value_col).alias("_x"),
                         F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate"))
    reps = reps.withColumn("_w", poisson_weight(F.col("video_id"), F.col("replicate"), seed))
    per = reps.groupBy(*group, "replicate").agg(
        (F.sum(F.col("_w") * F.col("_x")) / F.sum("_w")).alias("_m"))
    spread = per.groupBy(*group).agg(
        F.avg("_m").alias("mean"), F.stddev_samp("_m").alias("std"),
        F.percentile("_m", F.lit(0.025)).alias("ci_low"), F.percentile("_m", F.lit(0.975)).alias("ci_high"),
        F.count("_m").cast("int").alias("replicates"))
    full = values.groupBy(*group).agg(F.avg(value_col).alias("estimate"), F.count(F.lit(1)).alias("n"))
    return full.join(spread, group).select(*group, "estimate", "mean", "std", "ci_low", "ci_high",
                                           "replicates", "n")


def silhouette_values_of(points: DataFrame, labels: DataFrame, left: DataFrame | None = None) -> DataFrame:
    """Per scored video: its silhouette ``s`` against all labelled videos (noise left out)."""
    lab = labels.where(F.col("cluster") != -1)
    methods = sorted(r["method"] for r in lab.select("method").distinct().collect())
    return _silhouettes_of(points, lab, methods or ["none"], left)
