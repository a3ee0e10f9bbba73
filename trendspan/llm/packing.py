"""Pack documents into sequences of a fixed number of tokens: linear grouping, then best fit.

Only the number of pieces of each length decides how sequences are filled, so
the plan is made from at most one count for each length, however many pieces
there are:

1. large pieces are put into groups of equal size and count as long as the
   longest of their group;
2. the mix of configurations (which groups share a sequence) that needs the
   fewest sequences is found by column generation;
3. the actual pieces take the places of their group, longest first;
4. what is left, and all small pieces, go where they fit best.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from .tables import numbered, read_table
from .text_arrays import rows_of, slices
from .tokens import vocabulary_path, word_ids

SEQUENCE_TOKENS = 2048
#: Groups of large pieces.
GROUPS = 96
#: Pieces longer than this share of a sequence are large; each share gives a plan, and the shortest plan is taken.
LARGE = (1 / 2, 1 / 3, 1 / 4)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, end: int = 0) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids_crc32) of every document's ids followed by ``end``.

    Documents of at most ``capacity`` ids are one piece. Longer ones are cut
    into pieces of ``capacity``, the first of which is shorter if need be. A
    null text is empty: its one id is ``end``.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64())])
    last = np.array([end], "<u4").tobytes()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(vocabulary)
        for batch, _, _ in slices(batches):
            rows = []
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.of_all(texts), strict=True):
                ids += last
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                rows += [(doc, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield rows_of(dict(zip(schema.names, map(list, columns), strict=True)), schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        task, "doc_id long, piece int, start long, length long, ids_crc32 long")


def configurations(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """How often each configuration is used in the best fractional packing of ``wanted`` pieces of ``sizes``.

    A configuration says how many pieces of each size share a sequence. It
    enters the basis if its pieces are worth more than the sequence it takes.
    """
    k = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    room = np.arange(capacity + 1)[None, :] - sizes[:, None]
    for _ in range(40 * k):
        worth = np.linalg.solve(basis.T, np.ones(k))
        value, steps = np.zeros(capacity + 1), []
        for _ in range(int(capacity // sizes.min())):
            longer = np.where(room >= 0, value[room.clip(0)] + worth[:, None], -1.0)
            size = longer.argmax(0)
            better = longer[size, np.arange(capacity + 1)] > value + 1e-12
            steps.append(np.where(better, size, -1))
            value = np.where(better, longer[size, np.arange(capacity + 1)], value)
        if value[-1] <= 1 + 1e-7:
            break
        entering, left = np.zeros(k), capacity
        for step in reversed(steps):
            if step[left] >= 0:
                entering[step[left]] += 1
                left -= sizes[step[left]]
        used, change = np.linalg.solve(basis, np.column_stack([wanted, entering])).T
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.maximum(change, 1e-9), np.inf)
        basis[:, ratio.argmin()] = entering
    return list(zip(basis.T.astype(int), np.linalg.solve(basis, wanted), strict=True))


class _Plan:
    """Runs of like sequences, and where runs of like pieces go.

    A run (sequence, count, used) stands for ``count`` sequences from number
    ``sequence`` on that are filled alike.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity, self.sequences = capacity, 0
        self.placed: list[tuple[int, int, int]] = []  # first piece, its sequence, its offset
        self.open: dict[int, list[tuple[int, int]]] = {}  # runs by what is free
        self.free: list[int] = []

    def new(self, count: int) -> tuple[int, int, int]:
        self.sequences += count
        return self.sequences - count, count, 0

    def keep_open(self, run: tuple[int, int, int]) -> None:
        if room := self.capacity - run[2]:
            if room not in self.open:
                self.open[room] = []
                insort(self.free, room)
            self.open[room].append(run[:2])

    def best_fit(self, first: int, count: int, length: int) -> None:
        """Place ``count`` pieces of one length where least room is left over."""
        while count:
            at = bisect_left(self.free, length)
            if at == len(self.free):
                self.keep_open(self.new(-(-count // (self.capacity // length))))
                continue
            room = self.free[at]
            sequence, many = self.open[room].pop()
            taken = min(many, count)
            if taken < many:
                self.open[room].append((sequence + taken, many - taken))
            if not self.open[room]:
                del self.open[room], self.free[at]
            self.placed.append((first, sequence, self.capacity - room))
            self.keep_open((sequence, taken, self.capacity - room + length))
            first, count = first + taken, count - taken


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = GROUPS,
                   shares: tuple[float, ...] = LARGE) -> tuple[np.ndarray, int]:
    """The plan with the fewest sequences; small pieces fill gaps best where few lengths count as large."""
    return min((_plan_sequences(counts, capacity, groups, s) for s in shares), key=lambda plan: plan[1])


def _plan_sequences(counts: dict[int, int], capacity: int, groups: int, share: float) -> tuple[np.ndarray, int]:
    """Where pieces go that are numbered from the longest to the shortest.

    ``counts`` has the number of pieces of each length from 1 to ``capacity``.
    Returns rows (piece, sequence, offset), each good up to the next row's
    piece (both numbers then grow by one), and the number of sequences.
    """
    plan, at = _Plan(capacity), 0
    runs = []  # first piece, count, length
    for length in sorted(counts, reverse=True):
        runs.append([at, counts[length], length])
        at += counts[length]
    large = [r for r in runs if r[2] > capacity * share]
    rest = runs[len(large):]
    most = -(-sum(r[1] for r in large) // groups)
    grouped: list[list[list[int]]] = []
    for run in large:
        while run[1]:
            held = sum(r[1] for r in grouped[-1]) if grouped else 0
            if not grouped or held >= most:
                grouped.append([])
                held = 0
            taken = min(run[1], most - held)
            grouped[-1].append([run[0], taken, run[2]])
            run[0] += taken
            run[1] -= taken
    if grouped:
        sizes = np.array([g[0][2] for g in grouped])
        wanted = np.array([float(sum(r[1] for r in g)) for g in grouped])
        for mix, times in configurations(sizes, wanted, capacity):
            if (whole := int(times + 1e-6)) > 0:
                filled = [plan.new(whole)]
                for g in np.repeat(np.arange(len(mix)), mix):
                    filled = _substitute(plan, filled, grouped[g])
                for run in filled:
                    plan.keep_open(run)
    for first, count, length in sorted((r for g in grouped for r in g), key=lambda r: -r[2]) + rest:
        plan.best_fit(first, count, length)
    return np.array(sorted(plan.placed), np.int64).reshape(-1, 3), plan.sequences


def _substitute(plan: _Plan, filled: list[tuple[int, int, int]], group: list[list[int]]) -> list[tuple[int, int, int]]:
    """Put one actual piece of the group into every sequence of the runs."""
    out = []
    for sequence, count, used in filled:
        while count and group:
            first, many, length = group[0]
            taken = min(many, count)
            plan.placed.append((first, sequence, used))
            out.append((sequence, taken, used + length))
            sequence, count = sequence + taken, count - taken
            if taken == many:
                group.pop(0)
            else:
                group[0] = [first + taken, many - taken, length]
        if count:
            out.append((sequence, count, used))
    return out


def pack_pieces(pieces: DataFrame, order: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Offsets in a sequence start at 0 and leave no gap. ``order`` names columns
    that order pieces of the same length. An empty table stays empty. Columns
    that already have one of the two names are replaced.
    """
    keep = [F.col(f"`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    ties = [F.col(f"`{c}`").alias(f"tie{i}") for i, c in enumerate(order)]
    whole = pieces.select(F.struct(*keep).alias("kept"), F.col("length").cast("long").alias("size"), *ties)
    ranked = numbered(whole, [F.desc("size"), *[f"tie{i}" for i in range(len(ties))]], "place").select("kept", "place")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan, _ = plan_sequences(counts, capacity)
    out = ranked.select("kept", F.lit(0).cast("long").alias("sequence_id"), F.col("place").alias("offset"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece = batch.column(2).to_numpy()
            run = plan[np.searchsorted(plan[:, 0], piece, "right") - 1]
            yield pa.record_batch([batch.column(0), pa.array(run[:, 1] + piece - run[:, 0]), pa.array(run[:, 2])],
                                  schema=batch.schema)

    return out.mapInArrow(task, out.schema).select("kept.*", "sequence_id", "offset")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of ``SEQUENCE_TOKENS``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pack_pieces(checkpointed(token_pieces(docs, vocabulary_path())), ["doc_id", "piece"])
