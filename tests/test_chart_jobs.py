"""Jobs on collection gaps, merged sources, fixed starts and new videos, against plain Python."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from tests.oracle import assert_same
from trendspan.operators import turnover as T
from trendspan.operators.profile import nearest_centroid
from trendspan.plans import history, ingest, models
from trendspan.plans.sql_statements import statement
from trendspan.schema import SNAPSHOT_COLUMNS


def test_gaps_name_missing_runs_and_alert_after_four(spark):
    day = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    log = [(day.replace(hour=4, minute=29, second=59), "fail"),  # belongs to the evening before
           (day.replace(hour=4, minute=30, second=7), "fail"), (day.replace(hour=5), "ok"),
           (day.replace(day=3, hour=16, minute=30), "ok")]
    got = T.collection_gaps(spark.createDataFrame(log, "run_ts_utc timestamp, status string")).orderBy("scheduled_at").collect()
    assert [(r.status, r.runs, r.delay_seconds, r.missed_in_a_row, r.alert) for r in got] == [
        ("fail", 1, 43199, 1, False), ("ok", 2, 7, 0, False), ("missing", 0, None, 1, False), ("missing", 0, None, 2, False),
        ("missing", 0, None, 3, False), ("missing", 0, None, 4, True), ("ok", 1, 0, 0, False)]
    assert T.collection_gaps(spark.createDataFrame([], "run_ts_utc timestamp, status string")).count() == 0


def merged_by_pandas(parts: list[tuple[pd.DataFrame, str]]) -> pd.DataFrame:
    """One row for each video and time: the earlier part, then the lower origin and position."""
    rows = pd.concat([p.sort_values([origin, "_pos"], kind="stable") for p, origin in parts])
    rows = rows.drop_duplicates(["video_id", "snapshot_ts"])[SNAPSHOT_COLUMNS].replace({"": None})
    return rows.assign(ingest_seq=range(len(rows)))


@pytest.fixture(scope="module")
def sources(spark, sf01):
    return ingest.archive_rows(spark, sf01).toPandas(), ingest.positioned_live_rows(spark, sf01).toPandas()


def test_combined_features_follow_the_feature_sql(spark, sf01, sources, tmp_path):
    archive, live = sources
    recent = archive[archive.snapshot_ts >= archive.snapshot_ts.max() - pd.Timedelta(days=90)]
    schema = spark.read.parquet(os.path.join(sf01, "chart_snapshots.parquet")).schema
    merged = merged_by_pandas([(recent, "file_id"), (live, "run_id")])
    rows = [tuple(None if pd.isna(v) else v.to_pydatetime() if isinstance(v, pd.Timestamp) else
                  int(v) if schema[c].dataType.typeName() in ("long", "integer") else v
                  for c, v in zip(merged.columns, r, strict=True)) for r in merged.astype(object).to_numpy()]
    spark.createDataFrame(rows, spark.createDataFrame([], schema).select(*merged.columns).schema) \
        .coalesce(1).write.parquet(str(tmp_path / "out"))
    part = next((tmp_path / "out").glob("*.parquet"))
    os.link(part, tmp_path / "chart_snapshots.parquet")
    assert_same(ingest.hybrid_feature_build(spark, sf01), statement("video_features"), str(tmp_path), ["video_id"])


def test_nearest_centroid_ties_go_to_the_lowest_cluster(spark):
    centres = spark.createDataFrame([(3, [0.0, 0.0]), (1, [2.0, 0.0])], "cluster int, centroid array<double>")
    new = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0])], "video_id string, vec array<double>")
    assert sorted(map(tuple, nearest_centroid(new, centres).collect())) == [("a", 1, 1.0), ("b", 3, 1.0)]


def test_new_videos_are_those_with_features_and_no_label(spark, sf01):
    placed = models.classify_new_videos(spark, sf01).toPandas()
    feats = {r.video_id for r in history.build_features(spark, sf01).select("video_id").collect()}
    labels = pd.read_parquet(os.path.join(sf01, "video_clusters.parquet")).query("method == 'kmeans'")
    assert placed.video_id.is_unique and set(placed.video_id) == feats - set(labels.video_id)
    assert set(placed.cluster) <= set(labels.cluster) and (placed.distance >= 0).all()
