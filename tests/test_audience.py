"""Channels' records and held-out tag rules, against SQL and a count by hand."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tests.oracle import _eq, duck, library_sql, spark_rows
from trendspan.plans import profiles


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_creator_scorecard_matches_stated_sql(spark, folder):
    sf_dir = os.path.join(data_root(), folder)
    con = duck(sf_dir)
    con.register("named_videos", profiles.assign_archetypes(spark, sf_dir).toPandas())
    want = con.execute(library_sql("plans/creator_scorecard.sql")).df().sort_values("channel_id")
    got = spark_rows(profiles.creator_scorecard(spark, sf_dir)).sort_values("channel_id")
    assert list(got.columns) == list(want.columns) and len(got) == len(want) > 0
    for g, w in zip(got.itertuples(index=False), want.itertuples(index=False)):
        assert all(_eq(a, b, 1e-9) for a, b in zip(g, w)), (g, w)
