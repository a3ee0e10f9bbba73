"""Near-duplicate documents by SimHash: fingerprints a few bits apart are linked.

Pairs are found by the generalised pigeonhole principle. The 64 bits are
grouped into parts, correlated bits together, and each part gets its own
threshold; two fingerprints within the total distance are within the threshold
in at least one part. Thresholds come from a dynamic program over the candidate
counts that the parts' value counts predict.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from .tables import linked_groups, read_table
from .text_arrays import rows_of, text_of

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BITS = 64
_SEED = 42


def text_fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if it is set in over half the XXH64 values of the text's shingles.

    Words are split at ASCII white space after A to Z are lower-cased. A text
    of fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    shingle = min(shingle, len(words))
    last = ends[shingle - 1:].tolist()
    first = [0, *(ends[:len(words) - shingle] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(first, last, strict=True)], ">u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprinted(docs: DataFrame, id_column: str, text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (id, fp): the 64-bit fingerprint of each text as a signed long. Null texts count as empty."""
    schema = pa.schema([("id", pa.int64()), ("fp", pa.int64())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_of(batch, "text")
            data = data.tobytes()
            fps = np.array([text_fingerprint(data[a:b], shingle) for a, b in zip(offsets, offsets[1:], strict=False)],
                           np.uint64)
            yield rows_of({"id": batch.column(0), "fp": fps.view(np.int64)}, schema)

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        task, "id long, fp long")


def correlated_parts(ones: np.ndarray, pairs: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Group the bits into equal parts, each grown from the bit pair that correlates most."""
    mean = ones / max(n, 1)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    like = np.abs(pairs / max(n, 1) - np.outer(mean, mean)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = BITS // parts + (k < BITS % parts)
        group = [min(left)]
        left.discard(group[0])
        while len(group) < size:
            nearest = max(left, key=lambda b: (like[b, group].sum(), -b))
            group.append(nearest)
            left.discard(nearest)
        groups.append(sorted(group))
    return groups


def allocated_thresholds(groupings: list[list[list[int]]], equal_pairs: list[list[float]], n: int,
                         distance: int) -> tuple[list[list[int]], list[int]]:
    """The grouping and the parts' thresholds with the least expected work.

    Thresholds above -1 (a part that is not probed) must add up, each plus one,
    to ``distance`` plus one. The work of a part is its probes and the pairs
    that meet: those with equal values, as counted, and those that would meet by
    chance in the larger neighbourhood.
    """
    def volume(size: int, t: int) -> float:
        return float(sum(np.prod([(size - i) / (i + 1) for i in range(j)]) for j in range(t + 1)))

    best = (float("inf"), groupings[0], [distance] + [-1] * (len(groupings[0]) - 1))
    for parts, equal in zip(groupings, equal_pairs, strict=True):
        ways = {0: (0.0, [])}  # by the sum so far
        for part, pairs in zip(parts, equal, strict=True):
            longer: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, chosen) in ways.items():
                for t in range(-1, distance + 1 - used):
                    near = volume(len(part), t) if t >= 0 else 0
                    work = near * n * 10 + pairs + n * n / 2 * (near - 1) / 2.0 ** len(part) if t >= 0 else 0
                    if used + t + 1 not in longer or cost + work < longer[used + t + 1][0]:
                        longer[used + t + 1] = (cost + work, [*chosen, t])
            ways = longer
        if distance + 1 in ways and ways[distance + 1][0] < best[0]:
            best = (ways[distance + 1][0], parts, ways[distance + 1][1])
    return best[1], best[2]


def _part_value(fps: np.ndarray, part: list[int]) -> np.ndarray:
    """The part's bits (0 is the highest) moved together."""
    value = np.zeros(len(fps), np.uint64)
    for b in part:
        value = value << np.uint64(1) | (fps >> np.uint64(BITS - 1 - b)) & np.uint64(1)
    return value


def _bit_counts(fps: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many fingerprints have each bit, and each pair of bits."""
    schema = pa.schema([("bit", pa.int32()), ("other", pa.int32()), ("n", pa.int64())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)
            counts += bits.T.astype(np.float32) @ bits.astype(np.float32)
        a, b = np.indices(counts.shape).reshape(2, -1)
        yield rows_of({"bit": a, "other": b, "n": counts.ravel().astype(np.int64)}, schema)

    pairs = np.zeros((BITS, BITS))
    for a, b, n in fps.mapInArrow(task, "bit int, other int, n long").groupBy("bit", "other").sum("n").collect():
        pairs[a, b] = n
    return pairs.diagonal().copy(), pairs


def _keyed(fps: DataFrame, parts: list[tuple[int, list[int], int]]) -> DataFrame:
    """Rows (part, value, fp): each part's value and its neighbours within the part's threshold."""
    schema = pa.schema([("part", pa.int32()), ("value", pa.int64()), ("fp", pa.int64())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for name, part, t in parts:
                value = _part_value(own.view(np.uint64), part)
                for flips in (c for j in range(t + 1) for c in combinations(range(len(part)), j)):
                    near = value ^ np.uint64(sum(1 << f for f in flips))
                    yield rows_of({"part": np.full(len(own), name), "value": near.view(np.int64), "fp": own}, schema)

    return fps.mapInArrow(task, "part int, value long, fp long")


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same nodes: each node and the least one it is linked with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], least)
        np.minimum.at(new, root[y], least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    far = root != np.arange(len(nodes))
    return nodes[far], nodes[root[far]]


def _links_of_group_run(keys: np.ndarray, fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints that share a key; ``keys`` are sorted."""
    a, b, waiting = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    at, step = np.arange(len(keys)), 1
    while len(at := at[at + step < len(keys)]) and len(at := at[keys[at] == keys[at + step]]):
        near = at[np.bitwise_count(fps[at] ^ fps[at + step]) <= distance]
        near = near[fps[near] != fps[near + step]]
        a.append(fps[near].view(np.int64))
        b.append(fps[near + step].view(np.int64))
        waiting += len(near)
        if waiting > 1 << 20:
            x, y = _spanning(np.concatenate(a), np.concatenate(b))
            a, b, waiting = [x], [y], 0
        step += 1
    return _spanning(np.concatenate(a), np.concatenate(b))


def near_fingerprints(fps: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``distance`` bits.

    Not every pair is returned: fingerprints that meet under one key get as
    many links as join them, so output grows with the rows and not with pairs.
    """
    n = fps.count()
    ones, pairs = _bit_counts(fps)
    most = min(distance + 1, 4)
    groupings = [correlated_parts(ones, pairs, n, k) for k in range(most, 0, -1) if k > 1 or distance == 0]
    named = [(i * 8 + j, part, 0) for i, parts in enumerate(groupings) for j, part in enumerate(parts)]
    met = {r["part"]: r["pairs"] for r in _keyed(fps, named).groupBy("part", "value").count().groupBy("part").agg(
        F.sum(F.col("count") * (F.col("count") - 1) / 2).alias("pairs")).collect()}
    equal = [[met.get(i * 8 + j, 0.0) for j in range(len(parts))] for i, parts in enumerate(groupings)]
    parts, thresholds = allocated_thresholds(groupings, equal, n, distance)
    probed = [(j, part, t) for j, (part, t) in enumerate(zip(parts, thresholds, strict=True)) if t >= 0]
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, 3), np.int64)
        for batch in batches:
            rows = np.column_stack([c.to_numpy() for c in batch.columns])
            rest = np.concatenate([rest, rows])
            new_key = np.flatnonzero((rest[1:, :2] != rest[:-1, :2]).any(1))
            if not len(new_key):
                continue
            whole, rest = rest[:new_key[-1] + 1], rest[new_key[-1] + 1:]
            yield linked(whole)
        if len(rest):
            yield linked(rest)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        key = np.concatenate([[0], np.cumsum((rows[1:, :2] != rows[:-1, :2]).any(1))])
        a, b = _links_of_group_run(key, np.ascontiguousarray(rows[:, 2]).view(np.uint64), distance)
        return rows_of({"a": a, "b": b}, schema)

    return (_keyed(fps, probed).repartition("part", "value").sortWithinPartitions("part", "value")
            .mapInArrow(task, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Rows (id, fp, component): the least id that chains of near fingerprints reach.

    One row comes back for each row of ``docs``. Null texts count as empty, and
    all texts without words are linked, as their fingerprint is 0. Rows with a
    null id get their component like any other; null ids are never its name,
    unless all ids of the component are null.
    """
    prints = checkpointed(fingerprinted(docs, id_column, text, shingle))
    distinct = checkpointed(prints.groupBy("fp").agg(F.min("id").alias("least")))
    roots = checkpointed(linked_groups(near_fingerprints(distinct.select("fp"), distance)))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .withColumn("root", F.coalesce("root", "fp")))
    named = rooted.groupBy("root").agg(F.min("least").alias("component"))
    classes = rooted.join(named, "root").select("fp", "component")
    return prints.join(classes, "fp").select("id", "fp", "component")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and the least document id of its near-duplicates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
