"""Score documents for quality with gradient-boosted trees over text statistics.

Statistics are computed for whole texts, batch by batch. Trees are grown on
histograms of a bounded sample of labelled rows and stored as flat arrays, so
that scoring follows all rows through a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table
from .text_arrays import byte_set, rows_of, slices, word_codes, words_of

#: Labelled rows that a model is fitted on at most.
TRAINING_ROWS = 100_000
#: Documents that score below this are rejected.
ACCEPTED_FROM = 0.3

STATISTICS = (
    "log_bytes", "log_words", "mean_word_bytes", "letters", "capitals", "digits", "stops", "symbols", "bars",
    "repeats_previous", "distinct_words", "common_words", "lines_per_word", "one_byte_words",
)
_CAPITALS, _LETTERS = byte_set((0x41, 0x5A)), byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_DIGITS, _STOPS, _BARS = byte_set((0x30, 0x39)), byte_set((0x2C, 0x2C), (0x2E, 0x2E)), byte_set((0x7C, 0x7C))
_SYMBOLS = byte_set((0x23, 0x26), (0x2A, 0x2B), (0x3C, 0x3E), (0x40, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; shares are of bytes or words, and 0 for an empty text."""
    size = np.diff(offsets)
    starts, ends, first = words_of(data, offsets)
    codes = word_codes(data, starts, ends)
    words = np.diff(first)
    row = np.repeat(np.arange(len(size)), words)

    def share(of: np.ndarray, place: np.ndarray, total: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(of, dtype=np.float64)])
        return (sums[place[1:]] - sums[place[:-1]]) / np.maximum(total, 1)

    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (row[1:] == row[:-1])
    order = np.lexsort((codes, row))
    new = np.ones(len(codes), bool)
    new[1:] = (codes[order][1:] != codes[order][:-1]) | (row[order][1:] != row[order][:-1])
    runs = np.diff(np.append(np.flatnonzero(new), len(codes)))
    most = np.zeros(len(size))
    np.maximum.at(most, row[order][new], runs)
    lines = share(data == 0x0A, offsets, words)
    return np.column_stack([
        np.log1p(size), np.log1p(words), share(ends - starts, first, words),
        *[share(kind[data], offsets, size) for kind in (_LETTERS, _CAPITALS, _DIGITS, _STOPS, _SYMBOLS, _BARS)],
        share(again, first, words), np.bincount(row[order][new], minlength=len(size)) / np.maximum(words, 1),
        most / np.maximum(words, 1), lines, share(ends - starts == 1, first, words)])


@dataclass(frozen=True)
class BoostedTrees:
    """Trees as flat arrays: a row at node ``i`` goes to ``child[i]``, or the next one if above ``cut[i]``."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: tuple[int, ...]
    depth: int
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The likelihood of label 1 for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for root in self.roots:
            at = np.full(len(x), root)
            for _ in range(self.depth):
                at = self.child[at] + (x[rows, self.feature[at]] > self.cut[at])
            total += self.value[at]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
              bins: int = 64, smoothing: float = 1.0) -> BoostedTrees:
    """Boost trees on the logistic loss; each level sums gradients into one histogram for all its nodes.

    Trees are complete: a node without a useful split sends all its rows to
    its first child. Without rows the model says 0.5.
    """
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T if len(x) else np.zeros((x.shape[1], bins - 1))
    binned = np.column_stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)])
    total, f_count = np.full(len(y), base), x.shape[1]
    feature, cut, child, value, roots = [], [], [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian = y - p, p * (1 - p)
        root, node = len(feature), np.zeros(len(y), np.int64)
        roots.append(root)
        for level in range(depth):
            width = 1 << level
            g, h = (np.zeros((width, f_count, bins)) for _ in range(2))
            for f in range(f_count):
                place = node * bins + binned[:, f]
                g[:, f] = np.bincount(place, gradient, width * bins).reshape(width, bins)
                h[:, f] = np.bincount(place, hessian, width * bins).reshape(width, bins)
            gl, hl = g.cumsum(2)[:, :, :-1], h.cumsum(2)[:, :, :-1]
            ga, ha = g.sum(2)[:, :, None], h.sum(2)[:, :, None]
            gain = gl ** 2 / (hl + smoothing) + (ga - gl) ** 2 / (ha - hl + smoothing) - ga ** 2 / (ha + smoothing)
            best = gain.reshape(width, -1).argmax(1)
            useful = gain.reshape(width, -1).max(1) > 1e-9
            f, b = np.divmod(best, bins - 1)
            first = root + width - 1
            feature += f.tolist()
            cut += np.where(useful, cuts[f, b], np.inf).tolist()
            child += (first + width + 2 * np.arange(width)).tolist()
            value += [0.0] * width
            node = node * 2 + (useful[node] & (binned[np.arange(len(y)), f[node]] > b[node]))
        width = 1 << depth
        leaf = rate * np.bincount(node, gradient, width) / (np.bincount(node, hessian, width) + smoothing)
        feature += [0] * width
        cut += [np.inf] * width
        child += list(range(root + width - 1, root + 2 * width - 1))
        value += leaf.tolist()
        total += leaf[node]
    return BoostedTrees(np.array(feature), np.array(cut), np.array(child), np.array(value), tuple(roots), depth, base)


def held_out(id_column: str = "doc_id"):
    """Whether a row is kept from training: one id in five, by its checksum."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit on labelled documents that are not held out: at most ``most``, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``quality``; rows with a null in either, or
    without a document, teach nothing.
    """
    known = (labels.select("doc_id", F.col("quality").cast("double").alias("y")).where("doc_id is not null and y is not null")
             .where(~held_out()).orderBy(F.xxhash64("doc_id"), "y").limit(most))
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("y", "text")
    schema = pa.schema([("y", pa.float64()), ("x", pa.list_(pa.float64()))])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            yield rows_of({"y": batch.column(0), "x": pa.array(list(text_statistics(data, offsets)), schema.field("x").type)}, schema)

    table = rows.mapInArrow(task, "y double, x array<double>").toArrow()
    x = table.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
    y = table.column("y").to_numpy()
    order = np.lexsort((*x.T, y))  # the same model, whatever order tasks end in
    return fit_trees(x[order], y[order])


def with_quality(docs: DataFrame, model: BoostedTrees, keep: tuple[str, ...]) -> DataFrame:
    """The columns ``keep`` and ``score``, the likelihood that the whole text is of good quality.

    Null texts are scored as empty ones. Every row comes back once.
    """
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), "text", F.lit(0.0).alias("score"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            yield pa.record_batch([batch.column(0), pa.nulls(batch.num_rows, batch.column(1).type),
                                   pa.array(model.scores(text_statistics(data, offsets)))], schema=batch.schema)

    return found.mapInArrow(task, found.schema).select("kept.*", "score")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, from a model that never saw the held-out fifth's labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_quality(docs, train_quality(docs, read_table(spark, data_dir, "labels")), ("doc_id",))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED_FROM).cast("int").alias("predicted"))
