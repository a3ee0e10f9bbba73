"""Find text that documents share: which windows of symbols occurred earlier.

A window is a fixed number of consecutive symbols (bytes or words) of one
document. Comparing all windows of a corpus would move far more data than the
corpus has, so windows are sent nowhere until they can matter:

1. Every window names its *anchor*, the short gram with the least hash inside
   it. Equal windows have equal anchors. Neighbours mostly share one, and the
   stretch of text that such a run of windows covers is an *entry*.
2. Entries meet by anchor as 12-byte records. An entry whose whole text came
   earlier is settled: all its windows are repeats. An anchor with a single
   text, anywhere, is settled as well.
3. Only where one anchor has different texts, or a text repeats itself, are the
   texts themselves sent, each once, to a *matcher* that compares their windows
   symbol by symbol. Texts of a crowded anchor, as at the edge of a passage that
   very many documents share, are sent window by window: equal windows meet, and
   each chunk sends only its first of them.

Documents are kept in chunks in a table that is bucketed by chunk, so the three
steps read them without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import checkpointed
from .tables import stored_by
from .text_arrays import BYTE_CODES, rows_of, slices, stirred, window_codes, window_minima, word_codes, words_of

#: Documents and, on average, text bytes of one chunk at most. A chunk is handled by one task at a time.
CHUNK_ROWS, CHUNK_BYTES = 1024, 64 << 20
#: Text bytes for each group of anchors that meet in one task, about.
GROUP_BYTES = 24 << 20
#: What a chunk says of an entry: its anchor and text, shortened, and its first document's place in a list.
RECORD = np.dtype([("anchor", "<u4"), ("text", "<u4"), ("more", "<u2"), ("doc", "<u2")])
_SETTLED, _CONTESTED, _CROWDED = 1, 2, 4
#: Different texts of one anchor that are compared as a whole in one task, at most.
CROWD = 2048
#: Windows of one entry at most; which of them are repeats is told by the bits of one number.
ENTRY_WINDOWS = 63

#: Given texts, the first document and place of each, and where its windows are, says which windows came earlier.
Matcher = Callable[[list[bytes], np.ndarray, np.ndarray], list[int]]


@dataclass(frozen=True)
class Windows:
    """What is compared: windows of ``length`` symbols, found by grams of ``gram`` symbols, at most ``length``.

    With ``within``, a window also repeats an earlier one of its own document.
    """

    length: int
    gram: int
    words: bool
    within: bool

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.length:
            raise ValueError(f"windows of {self.length} symbols cannot be found by grams of {self.gram}")

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Codes of a slice's symbols, first symbol of each row, and where symbols start and end."""
        if self.words:
            starts, ends, first = words_of(data, offsets)
            return word_codes(data, starts, ends), first, starts, ends
        places = np.arange(len(data) + 1)
        return BYTE_CODES[data], offsets, places[:-1], places[1:]


@dataclass
class Entries:
    """The entries of a chunk: one for each occurrence, and which of them are distinct.

    ``row`` is the document in the order of ids, ``start`` the first window,
    ``count`` the number of windows, ``text`` a hash of
    the covered text, ``span`` its place, ``inner`` whether it repeats itself.
    """

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    text: np.ndarray
    span: np.ndarray
    inner: np.ndarray
    first: np.ndarray  # occurrence that came first of each distinct entry, by anchor and text
    kind: np.ndarray  # distinct entry of each occurrence


def _slice_entries(codes: np.ndarray, first: np.ndarray, windows: Windows) -> tuple[np.ndarray, ...]:
    """(row, start, count, anchor, text, inner) of the runs of windows that share an anchor.

    ``inner`` says that a run has equal windows itself, where that matters.
    """
    n = len(codes) - windows.length + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (int, int, int, np.uint64, np.uint64, bool))
    shared = 1 << windows.gram.bit_length() - 1  # grams and windows are hashed alike up to this length
    hashed = window_codes(codes, shared)
    least = window_minima(window_codes(hashed, windows.gram, shared), windows.length - windows.gram + 1)[:n]
    inside = np.zeros(n + 1, np.int8)
    long = np.flatnonzero(np.diff(first) >= windows.length)
    np.add.at(inside, first[long], 1)
    np.add.at(inside, first[long + 1] - windows.length + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    new[first[long]] = True
    ends = inside.copy()
    ends[:-1] &= new[1:] | ~inside[1:]
    start, end = np.flatnonzero(new), np.flatnonzero(ends) + 1
    # a text that repeats itself may keep its anchor for long; its run is cut
    most = min(windows.length - windows.gram + 1, ENTRY_WINDOWS)
    pieces = -(-(end - start) // most)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(start, pieces) + nth * most
    count = np.minimum(np.repeat(end, pieces) - start, most)
    whole = window_codes(hashed, windows.length, shared)
    text = stirred(whole[start] + stirred(whole[start + count - 1] + count.astype(np.uint64)))
    row = np.searchsorted(first, start, "right") - 1
    inner = np.zeros(len(start), bool)
    if windows.within and len(start):
        run = np.searchsorted(start, np.arange(n), "right") - 1
        for apart in range(1, min(most, n)):
            same = np.flatnonzero(whole[:-apart] == whole[apart:])
            same = same[(run[same] == run[same + apart]) & inside[same] & inside[same + apart]]
            inner[run[same]] = True
    return row, start - first[row], count, stirred(least[start] + np.uint64(1)), text, inner


def _entries(chunk: pa.RecordBatch, windows: Windows) -> Entries:
    """All entries of a chunk whose rows are in the order of ids."""
    found, at = [], 0
    for batch, data, offsets in slices([chunk]):
        codes, first, begins, ends = windows.symbols(data, offsets)
        row, start, count, anchor, text, inner = _slice_entries(codes, first, windows)
        symbol = first[row] + start
        span = np.column_stack([begins[symbol], ends[symbol + count + windows.length - 2]]) - offsets[row][:, None] \
            if len(row) else np.zeros((0, 2), np.int64)
        found.append((row + at, start, count, anchor, text, span, inner))
        at += batch.num_rows
    row, start, count, anchor, text, span, inner = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort((text, anchor))  # stable, and occurrences are in order
    new = np.ones(len(order), bool)
    new[1:] = (anchor[order][1:] != anchor[order][:-1]) | (text[order][1:] != text[order][:-1])
    kind = np.empty(len(order), np.int64)
    kind[order] = np.cumsum(new) - 1
    return Entries(row, start, count, anchor, text, span, inner, order[new], kind)


def _chunk_rows(table: pa.Table) -> pa.RecordBatch:
    """A chunk's documents in the order of ids, nulls first."""
    ids = table.column("id").combine_chunks().fill_null(np.iinfo(np.int64).min).to_numpy()
    table = table.take(np.argsort(ids, kind="stable")).combine_chunks()
    return table.to_batches()[0] if table.num_rows else pa.RecordBatch.from_pylist([], table.schema)


def _ids(chunk: pa.RecordBatch) -> np.ndarray:
    return chunk.column("id").fill_null(np.iinfo(np.int64).min).to_numpy()


def _covered(chunk: pa.RecordBatch, entries: Entries, kinds: np.ndarray) -> list[bytes]:
    """The text of each of the distinct entries ``kinds``."""
    at, texts = entries.first[kinds], chunk.column("text")
    encoded: dict[int, bytes] = {}
    covered = []
    for r, (a, b) in zip(entries.row[at].tolist(), entries.span[at].tolist(), strict=True):
        if r not in encoded:
            encoded[r] = texts[r].as_buffer().to_pybytes()
        covered.append(encoded[r][a:b])
    return covered


def _crowded(chunk: pa.RecordBatch, entries: Entries, flags: np.ndarray, windows: Windows) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """The windows of crowded anchors by document and place: text, distinct entry, number in it, and first equal window."""
    kinds = np.flatnonzero(flags == _CONTESTED | _CROWDED)
    at = entries.first[kinds]
    kinds = kinds[np.lexsort((entries.start[at], entries.row[at]))]
    count = entries.count[entries.first[kinds]]
    texts = []
    for covered, n in zip(_covered(chunk, entries, kinds), count.tolist(), strict=True):
        symbols = covered.split() if windows.words else covered
        pieces = [symbols[i:i + windows.length] for i in range(n)]
        texts += [b" ".join(p) for p in pieces] if windows.words else pieces
    seen: dict[bytes, int] = {}
    first = np.array([seen.setdefault(t, i) for i, t in enumerate(texts)], np.int64)
    nth = np.arange(len(texts)) - np.repeat(np.cumsum(count) - count, count)
    return texts, np.repeat(kinds, count), nth, first


def _met(group: pa.Table) -> pa.Table:
    """Settle the entries of one group of anchors; flags come back in the order of each chunk's records."""
    records = [np.frombuffer(r, RECORD) for r in group.column("records").to_pylist()]
    docs = np.concatenate([np.frombuffer(d, np.int64)[r["doc"]] for d, r in
                           zip(group.column("docs").to_pylist(), records, strict=True)])
    every = np.concatenate(records)
    text = every["text"].astype(np.uint64) << np.uint64(16) | every["more"]
    order = np.lexsort((docs, text, every["anchor"]))
    anchor, text = every["anchor"][order], text[order]
    new_anchor = np.ones(len(order), bool)
    new_anchor[1:] = anchor[1:] != anchor[:-1]
    new_text = new_anchor.copy()
    new_text[1:] |= text[1:] != text[:-1]
    texts = np.add.reduceat(new_text.astype(np.int64), np.flatnonzero(new_anchor))
    flags = np.empty(len(order), np.uint8)
    earlier = docs[order] > docs[order][np.flatnonzero(new_text)][np.cumsum(new_text) - 1]
    flags[order] = _SETTLED * earlier + (_CONTESTED * (texts > 1) + _CROWDED * (texts > CROWD))[np.cumsum(new_anchor) - 1]
    cuts = np.cumsum([0, *map(len, records)])
    return pa.table({"chunk": group.column("chunk"), "part": group.column("part"),
                     "flags": pa.array([flags[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())})


def repeated_windows(docs: DataFrame, id_column: str, text: str, keep: tuple[str, ...], windows: Windows,
                     matcher: Matcher, finish: Callable[[pa.RecordBatch, list[np.ndarray]], pa.Table],
                     result: str | StructType) -> DataFrame:
    """Apply ``finish`` to each chunk of documents and the starts of their repeated windows.

    A window is repeated if an equal one starts in a document with a smaller
    id, or, with ``windows.within``, earlier in its own. ``finish`` gets rows
    (kept, id, text) and, for each, sorted symbol numbers; it returns a table of
    the schema ``result``.
    """
    row = F.monotonically_increasing_id()
    size, count = docs.agg(F.coalesce(F.sum(F.octet_length(F.col(f"`{text}`"))), F.lit(0)), F.count("*")).first()
    chunk_rows = min(CHUNK_ROWS, max(1, CHUNK_BYTES * count // max(size, 1)))
    chunked = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"),
                          F.col(f"`{id_column}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
                          F.floor(row / chunk_rows).alias("chunk"))
    groups = size // GROUP_BYTES + 1
    chunks = stored_by(chunked, "chunk", min(groups * 2, 100_000))

    def parts_of(entries: Entries) -> list[np.ndarray]:
        """Distinct entries by the group that their anchor meets others in."""
        part = (entries.anchor[entries.first] >> np.uint64(32)) % np.uint64(groups)
        order = np.argsort(part, kind="stable")
        return np.split(order, np.searchsorted(part[order], np.arange(1, groups)))

    def describe(table: pa.Table) -> pa.Table:
        chunk = _chunk_rows(table)
        entries, ids, rows = _entries(chunk, windows), _ids(chunk), []
        for part, mine in enumerate(parts_of(entries)):
            if len(mine):
                at = entries.first[mine]
                record = np.empty(len(mine), RECORD)
                record["anchor"], record["text"] = entries.anchor[at] & np.uint64(0xFFFFFFFF), entries.text[at] & np.uint64(0xFFFFFFFF)
                docs, record["doc"] = np.unique(entries.row[at], return_inverse=True)
                record["more"] = entries.text[at] >> np.uint64(48)
                rows.append((part, ids[docs].tobytes(), record.tobytes()))
        n = len(rows)
        return pa.table({"part": pa.array([p for p, _, _ in rows], pa.int64()),
                         "chunk": pa.array([chunk.column("chunk")[0].as_py()] * n, pa.int64()),
                         "docs": pa.array([d for _, d, _ in rows], pa.binary()),
                         "records": pa.array([r for _, _, r in rows], pa.binary())})

    def flags_of(entries: Entries, told: pa.Table) -> np.ndarray:
        flags, parts = np.zeros(len(entries.first), np.uint8), parts_of(entries)
        for part, given in zip(told.column("part").to_pylist(), told.column("flags").to_pylist(), strict=True):
            flags[parts[part]] = np.frombuffer(given, np.uint8)
        return flags

    def contest(table: pa.Table, told: pa.Table) -> pa.Table:
        chunk = _chunk_rows(table)
        entries = _entries(chunk, windows)
        flags = flags_of(entries, told)
        sent = np.flatnonzero((flags == _CONTESTED) | (flags == 0) & entries.inner[entries.first])
        at, ids = entries.first[sent], _ids(chunk)
        # single windows are numbered from -1 down
        texts, kind, nth, first = _crowded(chunk, entries, flags, windows)
        single = np.flatnonzero(first == np.arange(len(first)))
        of = entries.first[kind[single]]
        keys = np.array([xxhash.xxh64_intdigest(texts[i]) for i in single.tolist()], np.uint64)
        every = np.concatenate([at, of])
        return pa.table({"anchor": np.concatenate([entries.anchor[at], keys]).view(np.int64),
                         "chunk": pa.array([chunk.column("chunk")[0].as_py()] * len(every), pa.int64()),
                         "entry": np.concatenate([sent, -1 - single]), "id": ids[entries.row[every]],
                         "start": np.concatenate([entries.start[at], entries.start[of] + nth[single]]),
                         "count": np.concatenate([entries.count[at], np.ones(len(of), np.int64)]),
                         "covered": pa.array(_covered(chunk, entries, sent) + [texts[i] for i in single.tolist()], pa.binary())})

    def match(table: pa.Table) -> pa.Table:
        places = np.column_stack([table.column(c).to_numpy() for c in ("id", "start", "count")])
        earlier = matcher(table.column("covered").to_pylist(), table.column("anchor").to_numpy(), places)
        return pa.table({"chunk": table.column("chunk"), "entry": table.column("entry"), "earlier": pa.array(earlier, pa.int64())})

    def conclude(table: pa.Table, told: pa.Table) -> pa.Table:
        chunk = _chunk_rows(table)
        entries = _entries(chunk, windows)
        matched = told.filter(pa.compute.is_valid(told.column("entries")))
        flags = flags_of(entries, told.filter(pa.compute.is_valid(told.column("flags"))))
        bits = np.where(flags & _SETTLED, -1, 0).astype(np.int64)
        texts, kind, nth, first = _crowded(chunk, entries, flags, windows)
        met = np.zeros(len(texts), bool)
        for which, earlier in zip(matched.column("entries").to_pylist(), matched.column("earlier").to_pylist(), strict=True):
            which, earlier = np.array(which, np.int64), np.array(earlier, np.int64)
            bits[which[which >= 0]] |= earlier[which >= 0]
            met[-1 - which[which < 0]] = True
        owner = _ids(chunk)[entries.row[entries.first[kind]]]
        later = met[first] | (first != np.arange(len(first)) if windows.within else owner > owner[first])
        np.bitwise_or.at(bits, kind[later], np.int64(1) << nth[later])
        first = entries.first[entries.kind]
        again = np.arange(len(first)) != first if windows.within else entries.row != entries.row[first]
        bits = np.where(again, -1, bits[entries.kind])
        some = np.flatnonzero(bits)
        nth = np.arange(entries.count[some].sum()) - np.repeat(np.cumsum(entries.count[some]) - entries.count[some], entries.count[some])
        repeated = (np.repeat(bits[some], entries.count[some]) >> nth & 1).astype(bool)
        rows = np.repeat(entries.row[some], entries.count[some])[repeated]
        starts = (np.repeat(entries.start[some], entries.count[some]) + nth)[repeated]
        order = np.lexsort((starts, rows))
        return finish(chunk, np.split(starts[order], np.searchsorted(rows[order], np.arange(1, chunk.num_rows))))

    described = chunks.groupBy("chunk").applyInArrow(describe, "part long, chunk long, docs binary, records binary")
    told = checkpointed(described.groupBy("part").applyInArrow(_met, "chunk long, part long, flags binary"))
    contested = chunks.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(
        contest, "anchor long, chunk long, entry long, id long, start long, count long, covered binary")
    matched = (contested.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(groups))).groupBy("shard")
               .applyInArrow(match, "chunk long, entry long, earlier long").where("earlier != 0")
               .groupBy("chunk").agg(F.collect_list("entry").alias("entries"), F.collect_list("earlier").alias("earlier")))
    answers = told.select("chunk", "part", "flags", F.lit(None).cast("array<long>").alias("entries"), F.lit(None).cast("array<long>").alias("earlier")) \
        .union(checkpointed(matched).select("chunk", F.lit(None).cast("long"), F.lit(None).cast("binary"), "entries", "earlier"))
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(conclude, result)


def covered_symbols(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` symbols lie in a window that begins at one of ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0
