"""Model jobs: preprocessing, PCA, clustering, distances and validation."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendspan.operators import cluster as C
from trendspan.operators import embedding as E
from trendspan.operators import labels as L
from trendspan.operators import neighbors as N
from trendspan.operators import preprocess as P
from trendspan.operators import profile as R
from trendspan.operators import reduce as D
from trendspan.operators import validate as V
from trendspan.operators.validate import silhouettes
from trendspan.operators.features import build_features as features_of
from trendspan.operators.ordering import interpolated_percentile, with_positions
from trendspan.session import checkpointed, new_work_dir, use_utc
from trendspan.sources import tables

log = logging.getLogger("trendspan.models")

K_NEIGHBOR = 5
EPS_QUANTILE = 0.90
MIN_SAMPLES = 5
SILHOUETTE_SAMPLE = 10_000
DECK_K = 6
SEED = 42
N_INIT = 10
SCAN_KS = list(range(2, 11))
MAX_SHARE = 0.55
METHODS = ["kmeans", "ward", "dbscan"]


# -- preprocessing -----------------------------------------------------------

def _preprocess(spark: SparkSession, base_dir: str, exact: bool, name: str) -> DataFrame:
    use_utc(spark)
    feats = features_of(tables.snapshots(spark, base_dir))
    matrix, model = P.fit_transform(checkpointed(feats), exact=exact)
    folder = new_work_dir(spark, name)
    spark.createDataFrame([(model.to_json(),)], "model string").coalesce(1).write.text(f"{folder}/model")
    matrix.write.parquet(f"{folder}/matrix")
    return spark.read.parquet(f"{folder}/matrix")


def preprocess_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model matrix ``(video_id, vec)`` with exact percentiles; the fitted model is saved."""
    return _preprocess(spark, base_dir, True, "preprocess_features")


def approx_preprocess_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model matrix with sketch-based percentiles, for very large feature tables."""
    return _preprocess(spark, base_dir, False, "approx_preprocess_features")


# -- PCA ---------------------------------------------------------------------

def pca_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model vectors projected on the fewest components explaining more than 95%."""
    return D.pca_scores(tables.video_vectors(spark, base_dir))


def pca_variance_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explained and cumulative variance ratio of the kept components."""
    return D.variance_curve(D.fit_pca(tables.video_vectors(spark, base_dir)), spark)


def pca_top_loadings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight largest absolute loadings of components 1 and 2."""
    return D.top_loadings(D.fit_pca(tables.video_vectors(spark, base_dir)), spark)


def embed_2d_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-dimensional map from the first two principal components."""
    return D.embed_2d(tables.video_vectors(spark, base_dir))


def scores_as_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(video_id, vec)`` where ``vec`` holds the PCA scores of the model vectors."""
    return D.pca_scores(tables.video_vectors(spark, base_dir)).withColumnRenamed("scores", "vec")


# -- clustering --------------------------------------------------------------

def kmeans_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """K-Means (k = 6) on the PCA scores, best of ten seeded starts by inertia."""
    pts = checkpointed(scores_as_points(spark, base_dir))
    labels, _, _ = C.kmeans(pts, DECK_K, seed=SEED, n_init=N_INIT)
    return labels


def kmeans_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per k in 2..10: inertia, silhouette, Calinski-Harabasz, largest share; ``chosen`` marks the k kept.

    The chosen k has the best silhouette among k whose largest cluster holds
    at most 55% of videos (best overall if none does); ties go to the smaller k.
    """
    pts = checkpointed(scores_as_points(spark, base_dir))
    return C.kmeans_scan(pts, SCAN_KS, seed=SEED, n_init=N_INIT, max_share=MAX_SHARE)


def kmeans_scan_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The k scan on the model vectors from fixed starts, repeatable by any other engine."""
    return C.fixed_start_scan(checkpointed(_vectors(spark, base_dir)), SCAN_KS, n_starts=N_INIT, max_share=MAX_SHARE)


def ward_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ward linkage of all model vectors, stopped at six groups."""
    return C.ward(_vectors(spark, base_dir), DECK_K)


def method_agreement_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per k in 2..10: how far K-Means and Ward linkage agree; ``chosen`` marks the k where they agree best."""
    return C.agreement_scan(checkpointed(_vectors(spark, base_dir)), SCAN_KS, N_INIT, MAX_SHARE)


def refit_stable_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster all videos anew, numbered so that most keep their stored K-Means cluster.

    The new labels are stored for the next run in the run's folder. With fewer
    than six distinct vectors there are no clusters and no rows.
    """
    points = checkpointed(_vectors(spark, base_dir))
    fits = C.best_fits(C.fixed_start_fits(points, [DECK_K], N_INIT))
    if not fits:
        return spark.createDataFrame([], "video_id string, cluster int, previous int, moved boolean")
    previous = L.method_labels(tables.video_clusters(spark, base_dir), "kmeans")
    placed = C.keep_numbers(C.assign(points, fits[DECK_K].centers),
                            previous.select("video_id", F.col("cluster").cast("int")), DECK_K)
    folder = new_work_dir(spark, "refit_stable_clusters")
    placed.write.parquet(f"{folder}/labels")
    return spark.read.parquet(f"{folder}/labels")


def classify_new_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place videos without a K-Means label into the cluster whose centre is nearest.

    Preprocessing, components and centres are fitted on the labelled videos
    alone and stored in the run's folder. Without labelled videos there is
    nothing to place others in, and the result is empty.
    """
    use_utc(spark)
    feats = checkpointed(features_of(tables.snapshots(spark, base_dir)))
    labels = checkpointed(L.method_labels(tables.video_clusters(spark, base_dir), "kmeans"))
    known = checkpointed(feats.join(labels.select("video_id"), "video_id", "left_semi"))
    if known.isEmpty():
        return spark.createDataFrame([], "video_id string, cluster int, distance double")
    matrix, prep = P.fit_transform(known)
    matrix = checkpointed(matrix)
    pca = D.fit_pca(matrix)
    kept = pca.kept()

    def scored(vectors: DataFrame) -> DataFrame:
        return vectors.select("video_id", D.project(vectors, pca, kept).alias("vec"))

    folder = new_work_dir(spark, "classify_new_videos")
    fitted = json.dumps({"preprocessing": json.loads(prep.to_json()), "mean": pca.mean.tolist(),
                         "components": pca.components[:kept].tolist()})
    spark.createDataFrame([(fitted,)], "model string").coalesce(1).write.text(f"{folder}/model")
    R.cluster_centroids(scored(matrix), labels, [], kept).write.parquet(f"{folder}/centres")
    new = scored(P.transform(feats.join(labels, "video_id", "left_anti"), prep))
    return R.nearest_centroid(new, spark.read.parquet(f"{folder}/centres"))


# -- nearest neighbours and density ------------------------------------------

def _vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.video_vectors(spark, base_dir).select("video_id", "vec")


def k_distance_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each video's distance to its 5th nearest other video, numbered in ascending order."""
    kth = N.k_smallest(_vectors(spark, base_dir), K_NEIGHBOR).where(F.col("rank") == K_NEIGHBOR)
    curve = with_positions(kth.select("video_id", "distance"), [F.col("distance").asc(), F.col("video_id").asc()])
    return curve.select("position", "video_id", "distance")


def suggest_eps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The interpolated 90th percentile of the 5th-neighbour distances, and the video count."""
    curve = checkpointed(k_distance_curve(spark, base_dir))
    n = curve.count()
    eps = interpolated_percentile(curve, "distance", EPS_QUANTILE, n)
    return spark.createDataFrame([(eps, n)], "eps double, n bigint")


def dbscan_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density clusters with the suggested radius and min_samples 5; -1 is noise."""
    eps = suggest_eps(spark, base_dir).first()["eps"]
    return C.dbscan(checkpointed(_vectors(spark, base_dir)), eps, MIN_SAMPLES)


# -- validation of stored labelings ------------------------------------------

def _stored(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.stored_labels(tables.video_clusters(spark, base_dir))


def _every_method(spark: SparkSession, base_dir: str, scored: DataFrame) -> DataFrame:
    """Scores with a row for every stored method; one that has noise alone gets NULL."""
    return _stored(spark, base_dir).select("method").distinct().join(scored, "method", "left")


def silhouette_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean silhouette of each stored method over the model vectors (exact)."""
    return silhouettes(_vectors(spark, base_dir), _stored(spark, base_dir))


def silhouette_sampled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouette per method from a hash-uniform sample of 10,000 videos scored against all."""
    labels = _stored(spark, base_dir)
    vecs = _vectors(spark, base_dir)
    sample = V.hash_sample(labels.where(F.col("cluster") != -1).join(vecs.select("video_id"), "video_id", "left_semi"),
                           SILHOUETTE_SAMPLE, SEED)
    return silhouettes(vecs, labels, left=sample)


def calinski_harabasz(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calinski-Harabasz index and inertia per stored method (noise left out)."""
    vecs = _vectors(spark, base_dir)
    labels = _stored(spark, base_dir).where(F.col("cluster") != -1)
    scored = V.calinski_harabasz(vecs, labels, R.dimension_of(vecs))
    return _every_method(spark, base_dir, scored).fillna(0, ["k", "n"])


def davies_bouldin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Davies-Bouldin index per stored method (noise left out)."""
    vecs = _vectors(spark, base_dir)
    labels = _stored(spark, base_dir).where(F.col("cluster") != -1)
    return _every_method(spark, base_dir, V.davies_bouldin(vecs, labels, R.dimension_of(vecs)))


def adjusted_rand_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """ARI between stored methods, and between K-Means and the hand labels."""
    stored = _stored(spark, base_dir)
    truth = L.latest_hand_labels(tables.archetype_labels(spark, base_dir)).select(
        "video_id", F.lower("archetype").alias("la"))
    pairs = [("kmeans", "ward"), ("kmeans", "dbscan"), ("ward", "dbscan"), ("kmeans", "truth")]
    out = None
    for a, b in pairs:
        la = stored.where(F.col("method") == a).select("video_id", F.col("cluster").cast("string").alias("la"))
        lb = (truth.withColumnRenamed("la", "lb") if b == "truth" else
              stored.where(F.col("method") == b).select("video_id", F.col("cluster").cast("string").alias("lb")))
        r = V.adjusted_rand_index(la, lb).select(F.lit(a).alias("method_a"), F.lit(b).alias("method_b"), "ari", "n")
        out = r if out is None else out.unionByName(r)
    return out


def label_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hand-labelled archetype against K-Means cluster, with margins."""
    truth = L.latest_hand_labels(tables.archetype_labels(spark, base_dir))
    return V.label_crosstab(truth, L.method_labels(tables.video_clusters(spark, base_dir), "kmeans"))


def compare_clusterings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per method: silhouette, cluster count, sizes (descending) and noise."""
    vecs = _vectors(spark, base_dir)
    labels = _stored(spark, base_dir).join(vecs.select("video_id"), "video_id", "left_semi")
    sil = silhouettes(vecs, labels)
    sizes = (labels.where(F.col("cluster") != -1).groupBy("method", "cluster").agg(F.count(F.lit(1)).alias("sz"))
             .groupBy("method").agg(F.sort_array(F.collect_list("sz"), asc=False).alias("sizes")))
    noise = labels.groupBy("method").agg(F.count_if(F.col("cluster") == -1).alias("noise"),
                                         F.count_if(F.col("cluster") != -1).alias("_nn"))
    out = noise.join(sizes, "method", "left").join(sil, "method", "left")
    ok = (F.col("method") != "dbscan") | ((F.size("sizes") >= 2) & (F.col("_nn") > 5))
    return out.select("method", F.when(ok, F.col("silhouette")).alias("silhouette"),
                      F.coalesce(F.size("sizes"), F.lit(0)).cast("int").alias("n_clusters"),
                      F.coalesce("sizes", F.array().cast("array<bigint>")).cast("array<bigint>").alias("sizes"),
                      F.col("noise").cast("bigint"))


def cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members and share of every cluster of every stored method (noise included)."""
    return R.cluster_sizes(_stored(spark, base_dir), ["method"]).select(
        "method", "cluster", F.col("n_videos").cast("bigint"), "share")


def cluster_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members and mean vector of every cluster of every stored method (noise excluded)."""
    vecs = _vectors(spark, base_dir)
    labels = _stored(spark, base_dir).where(F.col("cluster") != -1)
    return R.cluster_centroids(vecs, labels, ["method"], R.dimension_of(vecs))


BOOTSTRAP_REPLICATES = 100


def bootstrap_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and deviation of the K-Means silhouette over 100 Poisson resamples of videos.

    Each video's silhouette is computed once against all labelled
    videos; the resamples reweight the videos, so the spread measures how much
    the mean silhouette depends on which videos were observed.
    """
    labels = _stored(spark, base_dir).where(F.col("method") == "kmeans")
    vecs = _vectors(spark, base_dir)
    values = checkpointed(V.silhouette_values_of(vecs, labels))
    return V.bootstrap_mean(values.select("method", "video_id", "s"), "s", ["method"],
                            replicates=BOOTSTRAP_REPLICATES, seed=SEED)


EMBED_NEIGHBORS = 15


def neighbor_embedding_2d(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded 2-D map of the model vectors that keeps each video near its 15 nearest neighbours."""
    return E.neighbor_embedding(checkpointed(_vectors(spark, base_dir)), EMBED_NEIGHBORS, seed=SEED)


def map_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether videos keep their neighbours, and clusters stay together, on both 2-D maps."""
    vecs = checkpointed(_vectors(spark, base_dir))
    maps = {"pca": D.embed_2d(vecs), "neighbor": E.neighbor_embedding(vecs, EMBED_NEIGHBORS, seed=SEED)}
    labels = L.method_labels(tables.video_clusters(spark, base_dir), "kmeans")
    return E.map_quality(vecs, maps, labels.select("video_id", F.col("cluster").cast("int")), EMBED_NEIGHBORS)
