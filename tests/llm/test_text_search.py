"""Searches over texts against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from trendspan.llm import substring_index
from trendspan.llm.decontamination import find_passages
from trendspan.llm.simhash import near_duplicate_groups, text_fingerprint
from trendspan.llm.substring_index import remove_repeated_words


def made_up_texts(n: int = 60, seed: int = 3) -> list[tuple[int | None, str | None]]:
    """Random words with copies, shared passages, near copies, repetition, and odd rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 6)))
    passages = [" ".join(word() for _ in range(30)) for _ in range(3)]
    texts: list[str | None] = []
    for i in range(n):
        text = " ".join(word() for _ in range(r.choice([3, 40, 200])))
        if i % 3 == 0:
            text += r.choice([" ", "\n", ""]) + r.choice(passages) + " " + word()
        if i % 5 == 4:
            text = texts[r.randrange(i)] or ""
        if i % 7 == 6:
            words = (texts[r.randrange(i)] or "x").split()
            words[r.randrange(len(words))] = word()
            text = " ".join(words)
        texts.append(text)
    texts += [None, "", " ", "la " * 60, "ab" * 90, "é" * 70, "la " * 60, "x"]
    ids = list(range(0, 3 * len(texts), 3))
    r.shuffle(ids)
    return list(zip(ids, texts, strict=True))


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    # extra columns share names with what the operators add
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, removed string, chunk int").repartition(3)


def covered(symbols, length, seen):
    """Places covered by windows that are in ``seen``, and the windows."""
    gone, own = [False] * len(symbols), []
    for i in range(len(symbols) - length + 1):
        window = tuple(symbols[i:i + length])
        if window in seen:
            gone[i:i + length] = [True] * length
        own.append(window)
        if seen.within:
            seen.add(window)
    seen.update(own)
    return gone


class Seen(set):
    within = False


def test_passages_of_words(docs, rows):
    seen, want = Seen(), {}
    seen.within = True
    for i, t in sorted(rows):
        words = (t or "").encode().split()
        gone = covered(words, 20, seen)
        want[i] = b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()
    got = {r["doc_id"]: r["left"] for r in remove_repeated_words(docs).collect()}
    assert got == want


def test_fingerprint_by_definition():
    text = "One two  THREE\nfour é"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert text_fingerprint(text.encode()) == want
    assert text_fingerprint(b" \n") == 0
    assert text_fingerprint(b"Ab c") == xxhash.xxh64_intdigest(b"ab c", 42)


def test_components_by_all_pairs(docs, rows):
    prints = {i: text_fingerprint((t or "").encode()) for i, t in rows}
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and root[a] > root[b]:
                    root[a], changed = root[b], True
    assert {r["id"]: r["component"] for r in near_duplicate_groups(docs).collect()} == root


def test_benchmark_passages(spark, docs, rows):
    r = random.Random(5)
    long = [t for _, t in rows if t and len(t.split()) > 60]
    items = [(i, " ".join(t.split()[20:20 + n])) for i, (t, n) in enumerate(zip(long, [5, 10, 12, 25, 40], strict=False))]
    items += [(90, "zzz not there at all"), (91, None), (92, "..."), (93, items[2][1].upper().replace("É", "é")), (None, items[3][1])]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(i, tuple(w[k:k + min(10, len(w))])) for i, t in items if (w := split(t)) for k in range(len(w) - min(10, len(w)) + 1)]
    r.shuffle(items)
    found = find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for row in found:
        words, hit, ids = split(texts[row["doc_id"]]), set(), set()
        for i, window in windows:
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    ids |= {str(i)} if i is not None else set()
        assert row["n_words"] == len(words)
        assert {k for h in row["hits"] for k in range(h["start"], h["end"])} == hit
        assert row["items"] == sorted(ids)
