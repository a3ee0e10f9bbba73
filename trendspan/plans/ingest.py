"""Ingest jobs: archive files and landed payloads into the snapshot tables.

Each job takes a session and the folder holding the raw tables, writes what
it must store below the shared checkpoint folder (``spark.checkpoint.dir``),
and returns the resulting rows as a DataFrame.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspan.operators import snapshots as S
from trendspan.operators import summary
from trendspan.operators.features import build_features
from trendspan.operators.turnover import collection_gaps
from trendspan.schema import MASTER_COLUMNS, MASTER_SCHEMA, NUMERIC_FEATURES, SNAPSHOT_COLUMNS, SNAPSHOT_FIELDS
from trendspan.session import checkpointed, new_work_dir, use_utc
from trendspan.sources import archive as A
from trendspan.sources import payloads as P
from trendspan.sources import sinks
from trendspan.sources import tables

log = logging.getLogger("trendspan.ingest")

#: Days of the archive that the combined feature table keeps.
ARCHIVE_DAYS = 90


def _write_report(spark: SparkSession, folder: str, report: dict) -> None:
    """Store a small JSON run report beside the job's tables."""
    spark.createDataFrame([(json.dumps(report, default=str),)], "report string") \
        .coalesce(1).write.mode("overwrite").text(f"{folder}/report")
    log.info("%s", report)


# -- archive files -----------------------------------------------------------

def archive_file_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed archive file: the encoding it is read with and its line count."""
    use_utc(spark)
    return A.file_encodings(tables.archive_files(spark, base_dir))


def archive_layout_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed archive file: layout A, B or unknown, and its data record count.

    Unknown-layout files are flagged for review in a small table of their own.
    """
    use_utc(spark)
    layouts = A.file_layouts(tables.archive_files(spark, base_dir))
    folder = new_work_dir(spark, "archive_layout_detection")
    layouts.where(F.col("layout") == "unknown").write.parquet(f"{folder}/review")
    return spark.read.parquet(f"{folder}/review").unionByName(
        layouts.where(F.col("layout") != "unknown"))


def normalize_layout_a(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout-A records in the snapshot layout (undated ones included), with ``file_id``."""
    use_utc(spark)
    rows = A.normalized(tables.archive_files(spark, base_dir), layout="A")
    return rows.select(*SNAPSHOT_COLUMNS, "file_id")


def normalize_layout_b(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout-B records in the snapshot layout, with ``file_id``."""
    use_utc(spark)
    rows = A.normalized(tables.archive_files(spark, base_dir), layout="B")
    return rows.select(*SNAPSHOT_COLUMNS, "file_id")


def archive_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated archive rows with ``file_id`` and record position ``_pos``."""
    return A.normalized(tables.archive_files(spark, base_dir)).where(F.col("snapshot_ts").isNotNull())


def archive_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """All archive files to one ranked snapshot table, undated records dropped.

    Writes the normalised table, a table of the files of unknown layout, and a
    report that counts those files and the undated records dropped.
    """
    use_utc(spark)
    files = tables.archive_files(spark, base_dir)
    folder = new_work_dir(spark, "archive_ingest")
    rows = A.normalized(files)
    rows.write.parquet(f"{folder}/normalized_all")
    stored = spark.read.parquet(f"{folder}/normalized_all")
    undated = stored.where(F.col("snapshot_ts").isNull()).count()
    A.file_layouts(files).where("layout = 'unknown'").write.parquet(f"{folder}/unknown_layout")
    unknown = spark.read.parquet(f"{folder}/unknown_layout").count()
    dated = stored.where(F.col("snapshot_ts").isNotNull()).select(*SNAPSHOT_COLUMNS, "file_id")
    dated.write.parquet(f"{folder}/snapshots")
    _write_report(spark, folder, {"undated_dropped": undated, "unknown_layout_files": unknown})
    return spark.read.parquet(f"{folder}/snapshots")


# -- landed payloads ---------------------------------------------------------

def flatten_chart_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """One snapshot row per chart item of each usable run, without subscribers."""
    use_utc(spark)
    return P.flatten_charts(tables.payloads(spark, base_dir), enrich=False)


def flatten_channel_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's channel subscriber counts."""
    use_utc(spark)
    return P.flatten_channels(tables.payloads(spark, base_dir)).select(
        "run_id", "snapshot_ts", "channel_id", "subscribers")


def enrich_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart rows with the same run's subscriber count looked up by channel."""
    use_utc(spark)
    p = tables.payloads(spark, base_dir)
    joined = P.enrich_subscribers(P.flatten_charts(p, enrich=False), P.flatten_channels(p))
    return joined.select("run_id", "trending_rank", "video_id", "channel_id", "channel_subscriber_count")


def collector_run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """One audit row per landed run, appended to a run-log table."""
    use_utc(spark)
    folder = new_work_dir(spark, "collector_run_log")
    P.run_log(tables.payloads(spark, base_dir)).write.mode("append").parquet(f"{folder}/run_log")
    return spark.read.parquet(f"{folder}/run_log")


def collection_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which scheduled collector runs worked, failed or never landed; four misses in a row raise an alert."""
    use_utc(spark)
    return collection_gaps(P.run_log(tables.payloads(spark, base_dir)))


def live_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched live snapshot rows with ``run_id``."""
    return P.flatten_charts(tables.payloads(spark, base_dir), enrich=True)


def positioned_live_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """``live_rows`` with their place in the run as ``_pos``, ready to be merged."""
    return live_rows(spark, base_dir).withColumn("_pos", F.col("trending_rank").cast("bigint"))


def store_live_batch(spark: SparkSession, payloads: DataFrame, folder: str) -> DataFrame:
    """Flatten and enrich one batch of payloads, then store it three ways.

    Writes the run partitions (same second replaced), appends to the master
    table (ingest order after its current maximum) and appends one run-log row
    per payload. Returns the batch's flattened rows as written.
    """
    rows = P.flatten_charts(payloads, enrich=True)
    rows.write.mode("append").parquet(f"{folder}/live_rows")
    sinks.write_run_partitions(rows, f"{folder}/runs")
    P.run_log(payloads).write.mode("append").parquet(f"{folder}/run_log")
    return rows


def live_payload_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed runs to enriched snapshot rows; stores partitions, master rows and the run log."""
    use_utc(spark)
    folder = new_work_dir(spark, "live_payload_ingest")
    payloads = tables.payloads(spark, base_dir)
    store_live_batch(spark, payloads, folder)
    stored = spark.read.parquet(f"{folder}/live_rows")
    master_rows = sinks.next_ingest_seq(stored, 0)
    sinks.append_to_master(master_rows, f"{folder}/master")
    return stored


def write_snapshot_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live rows stored per run second (a rerun of a second replaces it), read back."""
    use_utc(spark)
    folder = new_work_dir(spark, "write_snapshot_partitions")
    sinks.write_run_partitions(live_rows(spark, base_dir), f"{folder}/runs")
    return sinks.read_run_partitions(spark, f"{folder}/runs")


def append_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """A copy of the master table with the enriched live rows appended, read back."""
    use_utc(spark)
    folder = new_work_dir(spark, "append_snapshots")
    master = f"{folder}/master"
    sinks.append_to_master(tables.snapshots(spark, base_dir), master)
    base = sinks.read_master(spark, master).agg(F.max("ingest_seq")).first()[0] or 0
    sinks.append_to_master(sinks.next_ingest_seq(live_rows(spark, base_dir), base), master)
    return sinks.read_master(spark, master)


def export_snapshots_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The master table exported as CSV with header, read back with a fixed schema."""
    use_utc(spark)
    folder = new_work_dir(spark, "export_snapshots_csv")
    snaps = tables.snapshots(spark, base_dir).select(*MASTER_COLUMNS)
    sinks.write_csv(snaps, f"{folder}/csv")
    return sinks.read_csv(spark, f"{folder}/csv", MASTER_SCHEMA)


def snapshot_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive and live rows merged to one row per video and time, archive first.

    Writes the merged master table and a report of rows in and out.
    """
    use_utc(spark)
    folder = new_work_dir(spark, "snapshot_merge")
    archive = checkpointed(archive_rows(spark, base_dir))
    live = checkpointed(positioned_live_rows(spark, base_dir))
    merged = S.merge_snapshots([(archive, 0, "file_id"), (live, 1, "run_id")], SNAPSHOT_COLUMNS)
    merged.write.parquet(f"{folder}/merged")
    out = spark.read.schema(T.StructType([T.StructField(n, t) for n, t in SNAPSHOT_FIELDS])) \
        .parquet(f"{folder}/merged")
    rows_in = archive.count() + live.count()
    _write_report(spark, folder, {"rows_in": rows_in, "rows_out": out.count()})
    return out


def _features_of_merged(merged: DataFrame) -> DataFrame:
    """Features of merged snapshot rows, in which empty text counts as missing."""
    texts = {f.name for f in merged.schema if isinstance(f.dataType, T.StringType)}
    filled = merged.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c in texts else F.col(c) for c in SNAPSHOT_COLUMNS])
    return build_features(filled.withColumn("ingest_seq", F.lit(0).cast("bigint")))  # one row for each video and time


def hybrid_feature_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features of the archive's last 90 days merged with all live runs.

    Writes the merged snapshot table, the feature table and a report of the
    rows read and kept from either source.
    """
    use_utc(spark)
    folder = new_work_dir(spark, "hybrid_feature_build")
    archive = checkpointed(archive_rows(spark, base_dir))
    live = checkpointed(positioned_live_rows(spark, base_dir))
    recent = S.recent_days(archive, ARCHIVE_DAYS)
    S.merge_snapshots([(recent, 0, "file_id"), (live, 1, "run_id")], SNAPSHOT_COLUMNS, priority_as="source") \
        .write.parquet(f"{folder}/merged")
    merged = spark.read.parquet(f"{folder}/merged")
    _features_of_merged(merged).write.parquet(f"{folder}/features")
    kept = {r["source"]: r["count"] for r in merged.groupBy("source").count().collect()}
    _write_report(spark, folder, {"archive_rows": archive.count(), "archive_rows_kept": kept.get(0, 0),
                                  "live_rows": live.count(), "live_rows_kept": kept.get(1, 0)})
    return spark.read.parquet(f"{folder}/features")


def era_feature_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each numeric feature's distribution differs between archived and live videos."""
    use_utc(spark)
    sources = [(archive_rows(spark, base_dir), "file_id"), (positioned_live_rows(spark, base_dir), "run_id")]
    archive, live = (
        checkpointed(_features_of_merged(checkpointed(S.merge_snapshots([(rows, 0, origin)], SNAPSHOT_COLUMNS))))
        for rows, origin in sources)
    return summary.distribution_shift(archive, live, NUMERIC_FEATURES, ("archive", "live"))
