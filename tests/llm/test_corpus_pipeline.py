"""Stages of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

from corpus_pipeline import STAGES, cut_repeated_passages, keep_one_of_each, run
from trendspan.session import checkpoint_root


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    rows = [(None, "only here with no id at all"), (None, "a text that two rows have"), (7, "a text that two rows have"),
            (3, "the same words under the same id"), (3, "the same words under the same id"),
            (3, "quite another text under that id"), (None, "twice without any id"), (None, "twice without any id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = keep_one_of_each(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted({rows[i] for i in (0, 2, 3, 5, 6)}, key=str)


#: Names that the stages' operators give to columns of their own.
TAKEN = ["score", "kept", "row", "doc", "component", "id", "removed", "left", "left_text", "chunk", "hits", "items", "n_words",
         "piece", "place", "length", "sequence_id", "offset", "_row", "_part", "text.x"]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_stages_keep_columns_that_have_the_names_of_their_own(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        plain = stage(spark, docs, folder)
        extra = stage(spark, docs.selectExpr("*", *[f"doc_id AS `{c}`" for c in TAKEN]), folder)
        assert extra.columns == [*docs.columns, *TAKEN], name
        assert sorted(map(repr, extra.select(docs.columns).collect())) == sorted(map(repr, plain.collect())), name
        assert extra.where(" OR ".join(f"NOT doc_id <=> `{c}`" for c in TAKEN)).isEmpty(), name


def test_pieces_are_packed_whatever_their_columns_are_called(spark):
    from trendspan.llm.packing import pack_pieces
    pieces = spark.createDataFrame([(i, 600, 7, 8, 9) for i in range(4)], "doc_id long, length long, offset long, place int, _piece int")
    got = pack_pieces(pieces, ["doc_id"], 1000).collect()
    assert sorted(r["sequence_id"] for r in got) == [0, 1, 2, 3] and {r["offset"] for r in got} == {0}
    assert {(r["place"], r["_piece"]) for r in got} == {(8, 9)}


def test_whole_pipeline_on_odd_rows(spark, folder):
    got = run(spark, folder).collect()
    fill = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == fill.get(r["sequence_id"], 0)
        fill[r["sequence_id"]] = r["offset"] + r["length"]
    assert got and max(fill.values()) <= 2048


@pytest.mark.parametrize("stage", [keep_one_of_each, cut_repeated_passages])
def test_a_stage_stores_each_text_once(spark, stage):
    draw = random.Random(5)
    rows = [(i, draw.randbytes(5000).hex()) for i in range(200)]  # made up for the test; packs to half its length
    docs = spark.createDataFrame([*rows, (200, None)], "doc_id long, text string").repartition(2)
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.rglob("*.parquet"))
    assert sorted(stage(spark, docs, "").collect(), key=lambda r: r["doc_id"]) == [*rows, (200, None)]
    assert sum(p.stat().st_size for p in set(root.rglob("*.parquet")) - before) < 0.8 * sum(len(t) for _, t in rows)
