"""Jobs over the master snapshot table: cleaning, windows, summaries, features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspan.functions.columns import clean_each_tag
from trendspan.operators import audience as U
from trendspan.operators import snapshots as S
from trendspan.operators import summary as A
from trendspan.operators import turnover as C
from trendspan.operators.features import build_features as features_of
from trendspan.schema import DESCRIPTIVE_COLUMNS, MASTER_COLUMNS, ROBUST_FEATURES, STANDARD_FEATURES
from trendspan.session import new_work_dir, use_utc
from trendspan.sources import sinks, tables

log = logging.getLogger("trendspan.history")

#: Days kept by the recent-days window.
RECENT_DAYS = 30
#: Rows a video needs to be modelled.
MIN_OBS = 2
#: Batches the backfill upsert replays the table in.
UPSERT_BATCHES = 4


def drop_undated_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated rows unchanged; undated rows go to a quarantine table, their count is logged."""
    use_utc(spark)
    snaps = tables.snapshots(spark, base_dir)
    dated, undated = S.drop_undated(snaps)
    folder = new_work_dir(spark, "drop_undated_rows")
    undated.write.parquet(f"{folder}/quarantine")
    n = spark.read.parquet(f"{folder}/quarantine").count()
    log.info("quarantined %d undated snapshot rows in %s", n, folder)
    return dated.select(*MASTER_COLUMNS)


def strict_tag_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row's tags, each cleaned on its own; loaders clean only the text as a whole."""
    return tables.snapshots(spark, base_dir).select("ingest_seq", "video_id", clean_each_tag(F.col("tags")).alias("tags"))


def recent_days_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows within the last 30 days of the latest snapshot time, inclusive."""
    use_utc(spark)
    return S.recent_days(tables.snapshots(spark, base_dir), RECENT_DAYS).select(*MASTER_COLUMNS)


def min_observations_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of videos with at least two rows, repeats counting."""
    use_utc(spark)
    return S.min_observations(tables.snapshots(spark, base_dir), MIN_OBS).select(*MASTER_COLUMNS)


def singleton_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Videos seen in exactly one row."""
    use_utc(spark)
    return S.singleton_videos(tables.snapshots(spark, base_dir))


def dedupe_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per video and snapshot time, first arrival wins."""
    use_utc(spark)
    return S.dedupe_snapshots(tables.snapshots(spark, base_dir)).select(*MASTER_COLUMNS)


def upsert_snapshot_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the table in batches of increasing ``ingest_seq`` into a keyed master.

    Batches are equal steps between the least and the greatest ``ingest_seq``.
    Each batch inserts only absent (video_id, snapshot_ts) keys. The last batch
    is then replayed once more to show that a rerun changes nothing.
    """
    use_utc(spark)
    snaps = tables.snapshots(spark, base_dir)
    low, high = snaps.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    cuts = [] if low is None else [low + (high - low) * i // UPSERT_BATCHES for i in range(1, UPSERT_BATCHES)]
    bounds = [None, *sorted(set(cuts)), None]
    folder = new_work_dir(spark, "upsert_snapshot_backfill")
    path = f"{folder}/master"
    batches = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("ingest_seq") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("ingest_seq") <= F.lit(hi))
        batches.append(snaps.where(cond))
    for batch in batches + batches[-1:]:
        sinks.upsert_first_arrival(spark, batch, path, S.KEY)
    return sinks.read_master(spark, path)


def view_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours, views and views per hour since each video's previous row."""
    use_utc(spark)
    return S.view_deltas(tables.snapshots(spark, base_dir))


def snapshot_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct snapshot times of modelled videos, numbered in time order."""
    use_utc(spark)
    return S.snapshot_grid(S.min_observations(tables.snapshots(spark, base_dir), MIN_OBS))


def first_observed_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video, the earliest non-NULL value of each descriptive column."""
    use_utc(spark)
    return S.first_observed(tables.snapshots(spark, base_dir), DESCRIPTIVE_COLUMNS)


def normalized_trajectories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours since first appearance and views over the video's maximum, per row."""
    use_utc(spark)
    return S.normalized_trajectories(tables.snapshots(spark, base_dir))


def chart_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Videos that enter, return, leave and stay from each snapshot to the next."""
    use_utc(spark)
    return C.chart_turnover(tables.snapshots(spark, base_dir))


def daily_view_gains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views that charting videos gained on each UTC day, by category."""
    use_utc(spark)
    return U.daily_view_gains(tables.snapshots(spark, base_dir))


def weekly_rising_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten tags that gained most ground on the chart in each week."""
    use_utc(spark)
    return U.rising_tags(tables.snapshots(spark, base_dir), 10)


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, videos, snapshots and time span of the snapshot table."""
    use_utc(spark)
    return A.dataset_summary(tables.snapshots(spark, base_dir))


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten categories with the most rows."""
    use_utc(spark)
    return A.top_categories(tables.snapshots(spark, base_dir), 10)


def observation_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of rows per video."""
    use_utc(spark)
    return A.observation_stats(tables.snapshots(spark, base_dir))


def observation_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Videos per number of rows."""
    use_utc(spark)
    return A.observation_histogram(tables.snapshots(spark, base_dir))


def missing_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten snapshot columns with the most NULLs."""
    use_utc(spark)
    return A.missing_counts(tables.snapshots(spark, base_dir), n=10)


def build_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 26 lifecycle and content features of every video seen at least twice."""
    use_utc(spark)
    return features_of(tables.snapshots(spark, base_dir), min_obs=MIN_OBS)


def feature_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """40-bin histograms of the 20 numeric model features."""
    use_utc(spark)
    feats = features_of(tables.snapshots(spark, base_dir), min_obs=MIN_OBS)
    return A.feature_histograms(feats, ROBUST_FEATURES + STANDARD_FEATURES, bins=40)
