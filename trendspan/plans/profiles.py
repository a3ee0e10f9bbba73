"""Profile jobs: stored K-Means labels joined to features and snapshots."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspan.operators import audience as U
from trendspan.operators import labels as L
from trendspan.operators import predict as PR
from trendspan.operators import profile as R
from trendspan.operators import snapshots as S
from trendspan.operators import turnover as C
from trendspan.operators.features import build_features as features_of
from trendspan.schema import DESCRIPTIVE_COLUMNS, FEATURE_COLUMNS, NUMERIC_FEATURES
from trendspan.session import checkpointed, new_work_dir, use_utc
from trendspan.sources import tables


def kmeans_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored K-Means labels ``(video_id, cluster)``."""
    return L.method_labels(tables.video_clusters(spark, base_dir), "kmeans")


def features(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return features_of(tables.snapshots(spark, base_dir))


def label_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows of K-Means-labelled videos with ``cluster`` and ``Cluster <n>`` names."""
    out = L.label_features(features(spark, base_dir), kmeans_labels(spark, base_dir))
    return out.select("video_id", *FEATURE_COLUMNS, F.col("cluster").cast("int"), "archetype")


def label_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every snapshot row of a K-Means-labelled video with its cluster."""
    use_utc(spark)
    return L.label_snapshots(tables.snapshots(spark, base_dir), kmeans_labels(spark, base_dir))


def profile_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster mean and z-score of each raw numeric feature."""
    return R.profile_clusters(features(spark, base_dir), kmeans_labels(spark, base_dir), NUMERIC_FEATURES)


def archetypes(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(names, labelled)``: cluster names by rule, and ``(video_id, cluster)`` of named videos."""
    feats = checkpointed(features(spark, base_dir))
    labels = kmeans_labels(spark, base_dir).join(feats.select("video_id"), "video_id", "left_semi")
    prof = R.profile_clusters(feats, labels, NUMERIC_FEATURES)
    sizes = R.cluster_sizes(labels, [])
    names = checkpointed(R.name_clusters(prof, sizes))
    return names, labels


def assign_archetypes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clustered video with its cluster's archetype name."""
    names, labels = archetypes(spark, base_dir)
    return labels.join(F.broadcast(names), "cluster").select("video_id", F.col("cluster").cast("int"), "archetype")


def cluster_exemplars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three videos nearest each K-Means centroid, with first title and channel."""
    use_utc(spark)
    vecs = tables.video_vectors(spark, base_dir).select("video_id", "vec")
    firsts = S.first_observed(tables.snapshots(spark, base_dir), ["title", "channel_title"])
    return R.cluster_exemplars(vecs, kmeans_labels(spark, base_dir), firsts, R.dimension_of(vecs))


def lifecycle_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean normalised view curve per K-Means cluster in 12-hour bins."""
    use_utc(spark)
    return R.lifecycle_curves(tables.snapshots(spark, base_dir), kmeans_labels(spark, base_dir))


def chart_survival_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many hours the videos of each K-Means cluster last on the chart (Kaplan-Meier)."""
    use_utc(spark)
    return C.survival_curves(tables.snapshots(spark, base_dir), kmeans_labels(spark, base_dir))


def cluster_feature_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank of each K-Means cluster's mean on every raw numeric feature."""
    return R.cluster_feature_ranks(profile_clusters(spark, base_dir))


def archetype_share_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of charting videos per archetype and calendar week."""
    named = assign_archetypes(spark, base_dir)
    return R.archetype_share(tables.snapshots(spark, base_dir), named)


def creator_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel: videos on the chart, how long they last and the archetype that prevails."""
    return U.creator_scorecard(tables.snapshots(spark, base_dir), assign_archetypes(spark, base_dir))


FIRST_COLUMNS = DESCRIPTIVE_COLUMNS


def predict_archetype(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archetype of every featured video predicted from its first-seen metadata.

    Trained on each video's latest hand label outside the fixed hold-out;
    the fitted model (or the constant it fell back to) is saved with its
    validation figures in the run's folder.
    """
    feats = checkpointed(features(spark, base_dir))
    inputs = checkpointed(PR.model_inputs(feats))
    hand = L.latest_hand_labels(tables.archetype_labels(spark, base_dir))
    labels = hand.select("video_id", PR.canonical_archetype(F.col("archetype")).alias("archetype")).where(
        F.col("archetype").isNotNull())
    model = PR.fit_archetype_model(inputs, labels)
    folder = new_work_dir(spark, "predict_archetype")
    if model.pipeline is not None:
        model.pipeline.write().save(f"{folder}/model")
    info = json.dumps({"kind": "pipeline" if model.pipeline is not None else "constant",
                       "constant": model.constant, "validation_accuracy": model.validation_accuracy,
                       "baseline_accuracy": model.baseline_accuracy})
    spark.createDataFrame([(info,)], "info string").coalesce(1).write.text(f"{folder}/model_info")
    return model.predict(inputs)
