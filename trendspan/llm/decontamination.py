"""Find benchmark passages in documents by a prefix-filtered containment join.

An item's text is cut into windows of consecutive words. A document can hold a
window only where it has the window's rarest word, so documents are probed for
those words alone; what meets is checked for room before and after that place,
then word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table
from .text_arrays import LOWER, byte_set, rows_of, slices, text_of, word_codes, words_of

WINDOW_WORDS = 10
#: Benchmark text that one pass over the documents looks for; more takes more passes.
BLOCK_BYTES = 16 << 20
#: Words are runs of digits, ASCII letters and all characters beyond ASCII.
BETWEEN_WORDS = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def _codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words of a slice: codes, starts, ends, first word of each row."""
    data = LOWER[data]
    starts, ends, first = words_of(data, offsets, BETWEEN_WORDS)
    return word_codes(data, starts, ends), starts, ends, first


def _item_windows(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows as rows of word codes (0 pads short ones), their lengths and the number of their item."""
    batch = pa.record_batch([texts], ["text"])
    codes, _, _, first = _codes(*text_of(batch))
    rows, sizes, items = [np.zeros((0, length), np.uint64)], [], []
    for item, (a, b) in enumerate(zip(first, first[1:], strict=False)):
        size = min(length, b - a)
        if size:
            windows = np.lib.stride_tricks.sliding_window_view(codes[a:b], size)
            rows.append(np.pad(windows, ((0, 0), (0, length - size))))
            sizes += [size] * len(windows)
            items += [item] * len(windows)
    return np.concatenate(rows), np.array(sizes, np.int64), np.array(items, np.int64)


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each benchmark word stands in the documents."""
    schema = pa.schema([("word", pa.int32()), ("n", pa.int64())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for _, data, offsets in slices(batches):
            codes = _codes(data, offsets)[0]
            place = np.searchsorted(vocabulary, codes)
            known = vocabulary[np.minimum(place, len(vocabulary) - 1)] == codes
            counts += np.bincount(place[known], minlength=len(counts))
        yield rows_of({"word": np.arange(len(counts)), "n": counts}, schema)

    total = np.zeros(len(vocabulary) + 1, np.int64)
    for word, n in docs.select("text").mapInArrow(task, "word int, n long").groupBy("word").sum("n").collect():
        total[word] = n
    return total[:-1]


class _Index:
    """Windows of one block of items, reached by their rarest word."""

    def __init__(self, ids: list, windows: np.ndarray, sizes: np.ndarray, items: np.ndarray,
                 vocabulary: np.ndarray, counts: np.ndarray) -> None:
        frequency = counts[np.searchsorted(vocabulary, windows).clip(max=len(vocabulary) - 1)]
        frequency[np.arange(windows.shape[1]) >= sizes[:, None]] = np.iinfo(np.int64).max
        place = frequency.argmin(1)
        rare = windows[np.arange(len(windows)), place]
        order = np.argsort(rare, kind="stable")
        self.ids, self.windows, self.sizes, self.items, self.place = ids, windows[order], sizes[order], items[order], place[order]
        self.words, self.first = np.unique(rare[order], return_index=True)
        self.until = np.append(self.first[1:], len(order))

    def occurrences(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows begin among the words of a slice, and which windows they are."""
        probe = np.searchsorted(self.words, codes).clip(max=len(self.words) - 1)
        at = np.flatnonzero(self.words[probe] == codes)
        probe = probe[at]
        many = self.until[probe] - self.first[probe]
        window = np.repeat(self.first[probe] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        at = np.repeat(at, many)
        row = np.searchsorted(first, at, "right") - 1
        start = at - self.place[window]
        fits = (start >= first[row]) & (start + self.sizes[window] <= first[row + 1])
        start, window = start[fits], window[fits]
        for k in range(self.windows.shape[1]):
            short = self.sizes[window] <= k
            same = short | (codes[np.where(short, start, start + k)] == self.windows[window, k])
            start, window = start[same], window[same]
        return start, window


def find_passages(docs: DataFrame, items: DataFrame, keep: tuple[str, ...] = ("doc_id",),
                  length: int = WINDOW_WORDS) -> DataFrame:
    """The columns ``keep`` of each document with ``n_words``, ``hits`` and ``items``.

    ``docs`` has ``text``; ``items`` has ``item_id`` and ``text``. ``hits``
    are (start, end) word ranges covered by occurrences of item windows,
    without overlaps; ``items`` are the ids, as text, of the items they come
    from. An item of fewer than ``length`` words is one window, an item without
    words none. Null texts have no words. Every row comes back once.

    Items are looked for in blocks of ``BLOCK_BYTES``, each with its own pass
    inside the same job, so no task holds more than one block at a time.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), "text",
                        F.lit(0).cast("long").alias("n_words"),
                        F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("hits"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        windows, sizes, owner = _item_windows(part.column("text").combine_chunks(), length)
        vocabulary = np.unique(windows[np.arange(length) < sizes[:, None]])
        if not len(vocabulary):
            vocabulary = np.zeros(1, np.uint64)
        index = _Index(part.column("item_id").to_pylist(), windows, sizes, owner, vocabulary,
                       _word_counts(docs, vocabulary)) if len(windows) else None
        found = found.mapInArrow(_matcher(index, last=block == blocks - 1), found.schema)
    return found.select("kept.*", "n_words", "hits", "items")


def _matcher(index: _Index | None, last: bool):
    """A task that adds one block's occurrences to ``hits`` and ``items``; the last one leaves the text out."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            codes, _, _, first = _codes(data, offsets)
            hits, items = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            start, window = index.occurrences(codes, first) if index else (np.zeros(0, int), np.zeros(0, int))
            row = np.searchsorted(first, start, "right") - 1
            for r in np.unique(row):
                mine = row == r
                ranges = {(int(a), int(b)) for a, b in zip(start[mine] - first[r], start[mine] - first[r]
                                                           + index.sizes[window[mine]], strict=True)}
                hits[r] = _joined(ranges | {(h["start"], h["end"]) for h in hits[r]})
                items[r] = sorted({index.ids[i] for i in np.unique(index.items[window[mine]])} - {None} | set(items[r]))
            text = pa.nulls(batch.num_rows, batch.column(1).type) if last else batch.column(1)
            columns = [batch.column(0), text, pa.array(np.diff(first), pa.int64()),
                       pa.array(hits, batch.column(3).type), pa.array(items, batch.column(4).type)]
            yield pa.record_batch(columns, schema=batch.schema)
    return task


def _joined(ranges: set[tuple[int, int]]) -> list[dict[str, int]]:
    """Ranges without overlaps that cover the same places."""
    out: list[dict[str, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1]["end"]:
            out[-1]["end"] = max(b, out[-1]["end"])
        else:
            out.append({"start": a, "end": b})
    return out


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each document's words lie in passages of the benchmark, and in which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))
