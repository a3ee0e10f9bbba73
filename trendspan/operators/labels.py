"""Cluster labels and hand labels as keyed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The six archetype names, in the order the naming rules try them.
ARCHETYPES = ["Drumbeat", "Marathon", "Beloved", "Firework", "Flash", "Standard"]


def stored_labels(clusters: DataFrame, method: str | None = None) -> DataFrame:
    """``(method, video_id, cluster)``, one row per (method, video); copies removed."""
    rows = clusters.select("method", "video_id", F.col("cluster").cast("int").alias("cluster"))
    if method is not None:
        rows = rows.where(F.col("method") == method)
    return rows.dropDuplicates(["method", "video_id"])


def method_labels(clusters: DataFrame, method: str) -> DataFrame:
    """``(video_id, cluster)`` of one stored method."""
    return stored_labels(clusters, method).select("video_id", "cluster")


def proper_case(text: Column) -> Column:
    """First letter upper case, the rest lower case."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, F.lit(2), F.length(text))))


def latest_hand_labels(labels: DataFrame) -> DataFrame:
    """``(video_id, archetype)``: each video's latest label (ties: greatest text), cleaned.

    The label is trimmed and put in proper case, so stray case and spaces
    compare equal to the canonical names.
    """
    w = Window.partitionBy("video_id").orderBy(F.col("labeled_at").desc(), F.col("archetype").desc())
    latest = (labels.where(F.col("video_id").isNotNull())
              .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1))
    return latest.select("video_id", proper_case(F.trim(F.col("archetype"))).alias("archetype"))


def label_features(features: DataFrame, labels: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Features of labelled videos with ``cluster`` and ``archetype``.

    Without ``names`` a cluster is called ``Cluster <n>``. ``names`` has one
    row per cluster, so it is broadcast.
    """
    joined = features.join(labels.select("video_id", "cluster"), "video_id")
    if names is None:
        return joined.withColumn("archetype", F.concat(F.lit("Cluster "), F.col("cluster").cast("string")))
    return joined.join(F.broadcast(names.select("cluster", "archetype")), "cluster", "left") \
        .select(*features.columns, "cluster", "archetype")


def label_snapshots(snaps: DataFrame, labels: DataFrame) -> DataFrame:
    """Every snapshot row of a labelled video with its cluster (inner join by video)."""
    return snaps.join(labels.select("video_id", "cluster"), "video_id").select(
        "ingest_seq", "video_id", "snapshot_ts", "view_count", "cluster")
