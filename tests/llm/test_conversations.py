"""Shared beginnings and repairs of conversations against brute force; the dialogues are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from trendspan.llm.conversation_repair import cheapest_edits, repair_report
from trendspan.llm.digests import IDS_PER_PIECE, ids_sha256
from trendspan.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def trie_of(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members: dict[tuple, list[int]] = {}
    for c, said in conversations.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(c)
    out, below = {}, {}
    for path in sorted(members, key=len, reverse=True):
        children = [p for p in members if len(p) == len(path) + 1 and p[:-1] == path]
        saved = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        below[path] = (sum(below[p][0] for p in children) or 1, saved + sum(below[p][1] for p in children))
        ends = sorted(c for c in members[path] if len(conversations[c]) == len(path))
        out[min(members[path]), len(path)] = (min(members[path[:-1]]) if path else None, len(members[path]), len(children),
                                              *below[path], sha(",".join(map(str, ends))))
    return out


def test_trie_counts_every_beginning(spark):
    r = random.Random(3)
    said = {c: [(r.choice(["user", "assistant", ""]), r.choice(["é", "no", ""])) for _ in range(r.choice([0, 1, 3, 8, 9, 16, 30]))]
            for c in range(150)}
    for c in range(60, 120):  # copies, and conversations that go on where others end
        said[c] = said[c - 60] + said[c][:c % 3]
    rows = [(c, i, role or None, text or None, "old") for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "nobody's", "old"))
    ids = spark.createDataFrame([(c,) for c in [*said, None]], "conv_id long")
    turns = spark.createDataFrame(rows, TURNS)
    got = {(g["conv_id"], g["depth"]): tuple(g)[2:] for g in prefix_trie(turns, ids).collect()}
    assert got == trie_of(said)
    assert prefix_trie(turns.limit(0)).count() == 0


def test_repeated_rows_are_repeated_turns(spark):
    rows = [(1, None, "user", "a", ""), (1, None, "user", "a", ""), (2, 0, "user", "a", "")]
    got = {(g["conv_id"], g["depth"]): g["n_convs"] for g in prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {(1, 0): 2, (1, 1): 2, (1, 2): 1}


def test_long_lists_of_ids_are_hashed_in_order(spark):
    n = 3 * IDS_PER_PIECE + 5
    df = spark.range(n).selectExpr("id % 2 = 0 AND id > 9 AS even", "id").repartition(7)
    got = {r["even"]: r["sha256"] for r in ids_sha256(df, "even", "id").collect()}
    even = [i for i in range(10, n) if i % 2 == 0]
    assert got == {True: sha(",".join(map(str, even))), False: sha(",".join(str(i) for i in range(n) if i not in set(even)))}


def repaired(rows: list[tuple[str, str]]) -> tuple:
    """Faults, cost, edits and result of the cheapest repair, by a search that takes the cheapest and least text first."""
    faults, seen = [], set()
    for role, text in rows:
        ends = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not ends else "duplicate" if (role, text) in seen else "truncated" if ends[-1] not in ".!?" else "")
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, lines = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            break
        if (at, last) in done:
            continue
        done.add((at, last))
        new = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 5, audit + "I", at, new[0], (*lines, f"{new}:")))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last, lines))
            if faults[at] in ("", "truncated"):
                cost += 5 * (faults[at] == "truncated")
                heapq.heappush(heap, (cost + 1, audit + "R", at + 1, new[0], (*lines, f"{new}:{text}")))
                if role and role[0] in follows[last]:
                    heapq.heappush(heap, (cost, audit + "K", at + 1, role[0], (*lines, f"{role}:{text}")))
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:], strict=False)]
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, sha("\n".join(lines)))


def test_repairs_are_the_cheapest(spark):
    r = random.Random(4)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", ""], ["Yes.", "So?", "é!\n", "cut off", " \n", "", "1.", "2.", "3."]
    said = {c: [(r.choice(roles), r.choice(texts)) for _ in range(r.randint(0, 12))] for c in range(300)}
    said[300] = [(("user", "assistant")[i % 2], f"{i}.") for i in range(2500)]
    rows = [(c, 2 * i, role or None, text or None, "old") for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in said], "conv_id long")
    got = {g["conv_id"]: tuple(g)[1:] for g in repair_report(spark.createDataFrame(rows, TURNS), ids).collect()}
    for c, turns in said.items():
        assert got[c] == (max(len(turns) - 1, 0), *repaired(turns)), turns
    assert got[300][5:7] == (0, "K" * 2500) and len(got) == len(said)


def test_turns_without_numbers_come_first(spark):
    rows = [(1, 3, "assistant", "B.", ""), (1, None, "user", "A.", ""), (None, 0, "user", "x", "")]
    turns = spark.createDataFrame(rows, TURNS)
    got = repair_report(turns, turns).collect()
    assert [(g["gaps"], g["audit"], g["repaired_sha256"]) for g in got] == [(0, "KK", sha("user:A.\nassistant:B."))]
    assert list(cheapest_edits("")) == []
