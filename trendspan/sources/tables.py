"""Readers for the raw and derived tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "chart_snapshots", "chart_payloads", "archive_files",
    "video_clusters", "video_vectors", "archetype_labels",
)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder (one Parquet dataset each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name``; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(base_dir, name))


def snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The master snapshot table: 23 snapshot columns plus ``ingest_seq``."""
    return read_table(spark, base_dir, "chart_snapshots")


def payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed collector runs: ``run_id, snapshot_ts, landed_at, chart_json, channels_json``."""
    return read_table(spark, base_dir, "chart_payloads")


def archive_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed archive CSV files: ``file_id, file_name, landed_at, body``."""
    return read_table(spark, base_dir, "archive_files")


def video_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored cluster labels: ``video_id, method, cluster``."""
    return read_table(spark, base_dir, "video_clusters")


def video_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model vectors: ``video_id, vec array<double>``."""
    return read_table(spark, base_dir, "video_vectors")


def archetype_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hand labels: ``video_id, archetype, labeled_at``."""
    return read_table(spark, base_dir, "archetype_labels")
