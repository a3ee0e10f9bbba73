"""Whole jobs over a folder with nulls, empty texts and repeated rows, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from trendspan.llm.chat import speaker_perspectives
from trendspan.llm.decontamination import benchmark_overlap
from trendspan.llm.packing import pack_documents
from trendspan.llm.quality import score_documents
from trendspan.llm.sharding import shard_documents
from trendspan.llm.sketches import fingerprint_documents
from trendspan.llm.url_filter import PAGE_RULES, judge_pages

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    docs = pd.read_parquet(f"{folder}/documents.parquet").sort_values("doc_id")
    return {i: t or "" for i, t in zip(docs["doc_id"].tolist(), docs["text"].tolist(), strict=True)}


def test_every_page_is_judged(spark, folder):
    pages = pd.read_parquet(f"{folder}/pages.parquet")
    got = {r["page_id"]: r for r in judge_pages(spark, folder).collect()}
    assert len(got) == len(pages)
    for page, url in zip(pages["page_id"].tolist(), pages["url"].tolist(), strict=True):
        host, path = "", ""
        if url and "://" in url:
            rest = re.split(r"[?#]", url.split("://", 1)[1], maxsplit=1)[0]
            host, slash, tail = rest.partition("/")
            host, path = host.translate(LOWER), slash + tail
        fits = [(len(rule), rule, verdict) for verdict, rule in PAGE_RULES for at, start in [rule.split("/", 1)]
                if (host == at or host.endswith("." + at)) and path.startswith("/" + start)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert tuple(got[page])[1:] == (host, path, rule, verdict), url


def test_fingerprints_of_documents_and_their_edits(spark, folder, texts):
    got = {r["doc_id"]: r for r in fingerprint_documents(spark, folder).collect()}
    assert got.keys() == texts.keys()
    order, prints = list(texts), {}
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        text, half, r = texts[i], len(texts[i]) // 2, got[i]
        edited = text[:len(text) - half] + texts[after][:half]
        assert r["n_chars"] == len(text) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, r["fingerprint"]) == r["fingerprint"]
        assert prints.setdefault(edited, r["edited_fingerprint"]) == r["edited_fingerprint"]
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
        assert r["near_next"] == 1 or texts[after] != text


def test_shards_hold_all_documents_in_equal_bytes(spark, folder, texts):
    shards = defaultdict(list)
    for r in shard_documents(spark, folder).collect():
        data = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        shards[r["shard"]].append(r)
    assert sum(map(len, shards.values())) == len(texts) and sorted(shards) == list(range(8))
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards.values())
    loads = [sum(r["size"] for r in s) for s in shards.values()]
    assert max(loads) - min(loads) <= 2 * max(len(t.encode()) + 1 for t in texts.values())


def test_quality_of_labels_never_seen(spark, folder, texts):
    got = {r["doc_id"]: r for r in score_documents(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for i, r in got.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3)
    labels = pd.read_parquet(f"{folder}/labels.parquet").dropna(subset=["quality"])
    known = [(got[i]["score"], q) for i, q in zip(labels["doc_id"], labels["quality"]) if i in got and got[i]["held_out"]]
    good, bad = (np.array([s for s, q in known if q == side]) for side in (1, 0))
    assert ((good[:, None] > bad) + (good[:, None] == bad) / 2).mean() > 0.9


def test_sequences_hold_every_piece_once(spark, folder, texts):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == texts.keys()
    for rows in pieces.values():
        rows.sort(key=lambda r: r["piece"])
        assert [r["start"] for r in rows] == [sum(p["length"] for p in rows[:i]) for i in range(len(rows))]
    for placed in sequences.values():
        placed.sort()
        assert [at for at, _ in placed] == [sum(n for _, n in placed[:i]) for i in range(len(placed))]
        assert sum(n for _, n in placed) <= 2048


def test_benchmark_windows_in_documents(spark, folder, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = pd.read_parquet(f"{folder}/benchmark.parquet")
    owners = defaultdict(set)
    for item, text in zip(items.iloc[:, 0].tolist(), items["text"].tolist(), strict=True):
        words = word.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - 9) if words else 0):
            owners[tuple(words[i:i + 10])].add(item)
    sizes = {len(w) for w in owners}
    for r in benchmark_overlap(spark, folder).collect():
        words = word.findall(texts[r["doc_id"]].translate(LOWER))
        hit, found = set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in owners:
                    hit.update(range(i, i + n))
                    found |= owners[tuple(words[i:i + n])]
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert tuple(r[c] for c in ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")) == (
            len(words), len(hit), len(found), digest, bool(hit))


def test_every_speaker_has_a_view_of_all_messages(spark, folder):
    turns = pd.read_parquet(f"{folder}/conversations.parquet")
    speakers, messages = defaultdict(set), defaultdict(int)
    for conv, role in zip(turns["conv_id"].tolist(), turns["role"].tolist(), strict=True):
        messages[conv] += 1
        speakers[conv] |= {role or "unknown"} - {"system"}
    seen, trained = defaultdict(int), defaultdict(int)
    for r in speaker_perspectives(spark, folder).collect():
        seen[r["conv_id"], r["perspective"]] += r["n_messages"]
        trained[r["conv_id"]] += len(r["trained"])
    assert seen == {(c, s): messages[c] for c in speakers for s in speakers[c]}
    own = turns[turns["role"] != "system"].groupby("conv_id").size().to_dict()  # each message is learned from in one view
    assert trained == own
