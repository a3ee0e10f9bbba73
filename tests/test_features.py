"""Lifecycle and content features on hand-built histories with known answers."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from trendspan.operators.features import build_features
from trendspan.schema import FEATURE_COLUMNS, MASTER_SCHEMA

T0 = dt.datetime(2026, 5, 2, 4, 30, tzinfo=dt.timezone.utc)

# (video, hours, views, likes, comments, rank, published offset hours or None)
HISTORIES = {
    "A": ([0, 12, 24, 36], [1000, 3400, 5200, 5800], [100, 340, 260, 290], [10, 34, 52, 58], [1, 2, 3, 4], -6),
    "B": ([0, 24, 72], [100, 340, 1300], [10, 34, 130], [1, 17, 39], [2, 4, 6], -24),
    "C": ([12, 12], [500, 500], [50, 50], [5, 5], [5, 6], 0),
    "D": ([36, 72], [0, 360], [0, 0], [0, 9], [7, 7], None),
    "S": ([48], [900], [9], [9], [1], 0),
}

EXPECTED = {
    "peak_views_per_hour": (200, 20, None, 10),
    "mean_views_per_hour": (133.333333, 15, None, 10),
    "hours_to_first_trend": (6, 24, 12, None),
    "decay_log_slope_48h": (0.047466, 0.027896, None, None),
    "half_life_hours": (24, 48, None, None),
    "days_observed_on_chart": (2, 3, 1, 2),
    "chart_presence_ratio": (1, 0.6, 2, 1),
    "rank_volatility": (1.290994, 2, 0.707107, 0),
    "returned_count": (0, 2, 0, 0),
    "mean_like_view_ratio": (0.075, 0.1, 0.1, 0),
    "mean_comment_view_ratio": (0.01, 0.03, 0.01, 0.025),
    "comment_like_ratio": (0.2, 0.3, 0.1, None),
    "engagement_growth": (-0.05, 0, 0, None),
}


def history_rows():
    rows, seq = [], 0
    for vid, (hours, views, likes, comments, ranks, pub) in HISTORIES.items():
        for h, v, lk, c, r in zip(hours, views, likes, comments, ranks):
            seq += 1
            ts = T0 + dt.timedelta(hours=h)
            published = None if pub is None else T0 + dt.timedelta(hours=pub)
            row = {name: None for name in MASTER_SCHEMA.fieldNames()}
            row.update(snapshot_ts=ts, video_id=vid, trending_rank=r, view_count=v,
                       like_count=lk, comment_count=c, published_at=published, ingest_seq=seq,
                       title="AbC हिंदी Éé Ⅷ" if vid == "A" else ("a🔥" if vid == "B" else None),
                       tags="a||b|" if vid == "A" else "", duration_iso="PT4M13S" if vid == "A" else "PT",
                       channel_subscriber_count=-1 if vid == "A" else 10_000)
            rows.append(tuple(row[n] for n in MASTER_SCHEMA.fieldNames()))
    return rows


@pytest.fixture(scope="module")
def features(spark):
    df = spark.createDataFrame(history_rows(), MASTER_SCHEMA)
    return {r["video_id"]: r.asDict() for r in build_features(df).collect()}


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-5, abs_tol=1e-6)


@pytest.mark.parametrize("feature", list(EXPECTED))
def test_lifecycle_values(features, feature):
    for vid, want in zip("ABCD", EXPECTED[feature]):
        got = features[vid][feature]
        assert close(got, want), (vid, feature, got, want)


def test_singletons_are_dropped_and_columns_ordered(spark, features):
    assert set(features) == {"A", "B", "C", "D"}
    df = build_features(spark.createDataFrame(history_rows(), MASTER_SCHEMA))
    assert df.columns == ["video_id"] + FEATURE_COLUMNS


def test_content_values(features):
    a, b, c = features["A"], features["B"], features["C"]
    assert a["title_caps_ratio"] == pytest.approx(3 / 7)
    assert (b["title_length"], b["title_has_emoji"]) == (2, 1)
    assert (a["tag_count"], a["mean_tag_length"]) == (4, 0.5)
    assert (b["tag_count"], b["mean_tag_length"]) == (0, 0.0)
    assert (a["duration_seconds"], a["is_short"]) == (253, 0)
    assert (b["duration_seconds"], b["is_short"]) == (0, 1)
    assert a["channel_size_bucket"] == "unknown" and b["channel_size_bucket"] == "micro"
    assert c["title_length"] == 0 and c["title_caps_ratio"] == 0.0
    assert a["language"] == "unknown"


def test_no_python_udf_in_plan(spark):
    df = build_features(spark.createDataFrame(history_rows(), MASTER_SCHEMA))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_on_tables(spark, folder):
    from tests.oracle import assert_same, library_sql
    from tests.conftest import data_root
    import os
    sf_dir = os.path.join(data_root(), folder)
    df = build_features(spark.read.parquet(os.path.join(sf_dir, "chart_snapshots.parquet")))
    assert_same(df, library_sql("operators/video_features.sql"), sf_dir, ["video_id"], tol=1e-6)
