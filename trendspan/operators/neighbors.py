"""Exact distance work on model vectors, in groups of bounded size.

Where only near vectors matter (the k nearest, those within a radius), they
meet in the cells of ``trendspan.operators.cells``. Where all distances count,
points are hashed into blocks, and every left block meets every right block.
Distances are computed with NumPy and reduced at once, so only reduced rows
leave the task.

Distances between near vectors are ``sqrt(sum((x - y) ** 2))`` computed on
differences, so equal vectors are exactly 0 apart and the same pair gives the
same value in every operator.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspan.operators.cells import CELL_ROWS, build_cells
from trendspan.operators.passing import HOST_ROWS, Block, apart, found_in_passing, packed, pairs_within
from trendspan.session import checkpointed, new_work_dir, shuffles_removed, stages_removed

#: Points per block.
BLOCK_ROWS = 2048
#: Right blocks that pass by a left block in one task.
PASSING_BLOCKS = 128
#: Sums of distances that are on disk at once, about.
ROUND_SUMS = 1 << 24
#: Left rows per NumPy chunk (keeps the difference tensor small).
CHUNK = 64
#: The same where distances come from a matrix product.
SUM_CHUNK = 128


def _block_count(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def _split(pdf: pd.DataFrame):
    left = pdf[pdf["side"] == 0]
    right = pdf[pdf["side"] == 1]
    lv = np.stack(left["vec"].to_numpy()) if len(left) else np.zeros((0, 0))
    rv = np.stack(right["vec"].to_numpy()) if len(right) else np.zeros((0, 0))
    return left, right, lv.astype(np.float64), rv.astype(np.float64)


def _distances(lv: np.ndarray, rv: np.ndarray):
    """Yield (start, block of distances) for chunks of left rows."""
    for s in range(0, lv.shape[0], CHUNK):
        diff = lv[s:s + CHUNK, None, :] - rv[None, :, :]
        yield s, np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))


class Nearest:
    """The k nearest others of each row of a block, among those that passed by."""

    columns = ["video_id", "distance", "neighbor"]

    def __init__(self, block: Block, k: int, decimals: int | None) -> None:
        self.block, self.k, self.decimals = block, k, decimals
        self.names = block.ids.to_numpy(zero_copy_only=False)
        self.bound = self._rounded(block.values["reach"])
        self.slack = 0.0 if decimals is None else 10.0 ** -decimals
        self.best = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, object))
        self.new, self.waiting = [], 0

    def _rounded(self, d: np.ndarray) -> np.ndarray:
        return d.copy() if self.decimals is None else np.round(d, self.decimals)

    def reach(self) -> np.ndarray:
        """How far each row still has to look."""
        return self.bound * (1 + 1e-9) + self.slack

    def measured(self, i: np.ndarray, other: Block, j: np.ndarray) -> np.ndarray:
        """What is compared: the distances between own rows ``i`` and the rows ``j`` of another block."""
        return self._rounded(apart(self.block.vec[i], other.vec[j]))

    def meet(self, other: Block, apart_from: np.ndarray) -> None:
        reach = self.reach()
        rows = np.flatnonzero(apart_from <= reach)
        if not len(rows):
            return
        i, j = pairs_within(self.block.vec[rows], other.vec, reach[rows])
        i = rows[i]
        d = self.measured(i, other, j)
        kept = d <= self.bound[i]
        i, j, d = i[kept], j[kept], d[kept]
        names = other.ids.take(pa.array(j)).to_numpy(zero_copy_only=False)
        others = self.names[i] != names
        self.new.append((i[others], d[others], names[others]))
        self.waiting += len(self.new[-1][0])
        if self.waiting > len(self.names):
            self._choose()

    def _choose(self) -> None:
        """Keep the k nearest; nothing beyond the k-th is looked for any more."""
        i, d, names = (np.concatenate(c) for c in zip(self.best, *self.new, strict=True))
        order = np.lexsort((names.astype(str), d, i))
        i = i[order]
        nth = np.arange(len(i)) - np.searchsorted(i, i)
        order, i, last = order[nth < self.k], i[nth < self.k], order[nth == self.k - 1]
        self.best, self.new, self.waiting = (i, d[order], names[order]), [], 0
        self.bound[i[np.flatnonzero(nth[nth < self.k] == self.k - 1)]] = d[last]

    def found(self) -> pa.Table:
        self._choose()
        i, d, names = self.best
        return pa.table([self.block.ids.take(pa.array(i)), pa.array(d), pa.array(names, pa.string())], self.columns)


def k_smallest(points: DataFrame, k: int, cell_rows: int = CELL_ROWS, decimals: int | None = None,
               round_rows: int = HOST_ROWS) -> DataFrame:
    """``(video_id, rank, distance, neighbor)``: each point's k nearest other points.

    Ties in distance are broken by the neighbour's id, so the result does not
    depend on partitioning. The k-th distance within a point's own cell bounds
    how far it has to look. With ``decimals``, distances are rounded first, so
    that other ways to compute them give the same neighbours.
    """
    def reach(block: Block) -> np.ndarray:
        v, ids, far = block.vec, block.ids.to_numpy(zero_copy_only=False), np.full(len(block.ids), np.inf)
        if len(ids) > k:
            for s, d in _distances(v, v):
                others = np.where(ids[s:s + len(d), None] == ids, np.inf, d)
                far[s:s + len(d)] = np.partition(others, k - 1, axis=1)[:, k - 1] * (1 + 1e-9)  # allows for rounding
        return far

    def ranked(found: DataFrame) -> DataFrame:
        w = Window.partitionBy("video_id").orderBy("distance", "neighbor")
        return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)

    with stages_removed(points.sparkSession) as keep:
        cells = build_cells(points, cell_rows)
        blocks = packed(cells, cells.points, reach=reach)
        parts = found_in_passing(cells, blocks, blocks, lambda block: Nearest(block, k, decimals),
                                 "video_id string, distance double, neighbor string", merge=lambda found: ranked(found).drop("rank"),
                                 host_rows=round_rows)
        keep(parts)
    return ranked(parts)


def _within(pdf: pd.DataFrame, eps: float) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray]:
    """Visitors and members of a group, and which of them are at most ``eps`` apart."""
    left, right, lv, rv = _split(pdf)
    near = np.zeros((len(left), len(right)), bool)
    if near.size:
        for s, d in _distances(lv, rv):
            near[s:s + len(d)] = d <= eps
    return left, right, near


def counts_within(groups: DataFrame, eps: float) -> DataFrame:
    """``(video_id, n)``: how many members each visitor finds within ``eps``, itself included; those that find none have no row."""
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        left, _, near = _within(pdf, eps)
        return pd.DataFrame({"video_id": left["video_id"], "n": near.sum(1)})[near.any(1)]

    return (groups.groupBy("cell", "chunk", "part").applyInPandas(kernel, "video_id string, n long")
            .groupBy("video_id").agg(F.sum("n").alias("n")))


def links_within(groups: DataFrame, eps: float) -> DataFrame:
    """``(src, dst)``: links that connect what pairs within ``eps`` connect.

    A group links each of its videos to one of the same component at most, so
    dense places give no more rows than sparse ones.
    """
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right, near = _within(pdf, eps)
        none = len(right)
        root, before = np.arange(none), None
        top = np.full(len(left), none)
        while none and len(left) and (before is None or (root != before).any()):
            before = root
            top = np.where(near, root[None, :], none).min(1)
            root = np.minimum(root, np.where(near, top[:, None], none).min(0))
            root = root[root]
        lids, rids = left["video_id"].to_numpy(), right["video_id"].to_numpy()
        found = top < none
        return pd.DataFrame({"src": np.concatenate([lids[found], rids]),
                             "dst": np.concatenate([rids[top[found]], rids[root]])}).query("src != dst")

    return groups.groupBy("cell", "chunk", "part").applyInPandas(kernel, "src string, dst string").distinct()


def least_within(groups: DataFrame, eps: float, column: str) -> DataFrame:
    """``(video_id, column)``: the least value of an int ``column`` among the members within ``eps`` of each visitor."""
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right, near = _within(pdf, eps)
        most = np.iinfo(np.int32).max
        value = right[column].to_numpy(np.int32) if len(right) else np.zeros(0, np.int32)
        least = np.where(near, value[None, :], most).min(1, initial=most)
        return pd.DataFrame({"video_id": left["video_id"], column: least})[least < most]

    return (groups.groupBy("cell", "chunk", "part").applyInPandas(kernel, f"video_id string, {column} int")
            .groupBy("video_id").agg(F.min(column).alias(column)))


def _summed_distances(lv: np.ndarray, rv: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (start, block of distances), by one matrix product for each few left rows.

    Used where distances are only summed. Those that the product cannot tell
    from 0 are computed on differences, so equal vectors are exactly 0 apart.
    """
    own, squares = (lv * lv).sum(1), (rv * rv).sum(1)
    left = np.column_stack([lv, own, np.ones(len(lv))])
    right = np.vstack([-2.0 * rv.T, np.ones(len(rv)), squares])
    for s in range(0, len(lv), SUM_CHUNK):
        d, size = left[s:s + SUM_CHUNK] @ right, own[s:s + SUM_CHUNK]
        if not d.min(initial=np.inf) >= (size.max() + squares.max(initial=0.0)) * 1e-9:
            i, j = np.nonzero(d < (size[:, None] + squares) * 1e-9)
            d[i, j] = ((lv[s + i] - rv[j]) ** 2).sum(1)
        yield s, np.sqrt(d, out=d)


def _packed(points: DataFrame, n_blocks: int) -> DataFrame:
    """One row for each block of points. A written table."""
    block = F.pmod(F.xxhash64("video_id"), F.lit(n_blocks)).cast("int").alias("block")
    return checkpointed(points.groupBy(block).agg(F.collect_list(F.struct("video_id", "vec", "labels", "scored")).alias("rows")))


def _unpacked(rows: pa.StructArray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors, labels and scored marks of a block."""
    ids, *lists = rows.flatten()
    return ids, *(c.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1) for c in lists)


#: For each label of a method (method's number, label): a block's summed distances to its members, and their number.
Sums = dict[tuple[int, int], np.ndarray]


def _add_distances(total: Sums, left_block: tuple, right_block: tuple) -> None:
    """Add the distances from each video of the left block to those of the right one, by label."""
    lids, lv, _, _ = left_block
    rids, rv, labels, _ = right_block
    keys = [(m, int(c)) for m in range(labels.shape[1]) for c in np.unique(labels[:, m]) if c != -2]
    if not keys:
        return
    member = np.stack([labels[:, m] == c for m, c in keys], 1).astype(np.float64)
    found = np.empty((2, len(lids), len(keys)))
    found[1] = member.sum(0)
    own = np.flatnonzero(pc.is_in(lids, value_set=rids).to_numpy(zero_copy_only=False))
    i, j = np.nonzero(lids.take(pa.array(own)).to_numpy(zero_copy_only=False)[:, None] == rids.to_numpy(zero_copy_only=False)) \
        if len(own) else (own, own)
    i = own[i]
    np.subtract.at(found[1], i, member[j])
    for s, d in _summed_distances(lv, rv):
        here = (i >= s) & (i < s + len(d))
        d[i[here] - s, j[here]] = 0.0
        found[0, s:s + len(d)] = d @ member
    for at, key in enumerate(keys):
        total[key] = total[key] + found[:, :, at] if key in total else found[:, :, at].copy()


def _found_in_blocks(points: DataFrame, n_methods: int, find: Callable[[tuple, Sums], pa.Table], schema: str,
                     block_rows: int, round_sums: int) -> DataFrame:
    """What ``find`` returns for each block of scored videos and its summed distances to all videos. A written table.

    Blocks are paired as they are read, so no copies of them are stored. A left
    block's sums are kept while right blocks pass by and leave the task once. A
    few left blocks have their turn at a time, and their sums are removed before
    the next ones come, so disk grows with the videos and not with blocks times labels.
    """
    spark, path = points.sparkSession, new_work_dir(points.sparkSession, "blocks")
    asked = F.exists("scored", lambda s: s)
    with shuffles_removed(spark):
        counts = points.agg(F.count(F.lit(1)).alias("all"), F.count_if(asked).alias("scored"),
                            *[F.size(F.collect_set(F.col("labels")[m])).alias(f"_{m}") for m in range(n_methods)]).first()
    n_left, n_right = _block_count(counts["scored"], block_rows), _block_count(counts["all"], block_rows)
    right = _packed(points, n_right)
    left = right if counts["scored"] == counts["all"] else _packed(points.where(asked), n_left)
    passing = math.ceil(n_right / PASSING_BLOCKS)
    at_once = max(1, round_sums // (passing * block_rows * max(1, sum(counts[2:]))))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told() -> pa.RecordBatch:
            keys = sorted(total)
            sums, n = (np.stack([total[k][side] for k in keys]) for side in (0, 1))
            return pa.record_batch([pa.array([held], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (
                np.array(keys, np.int32), sums, n.astype(np.int32)))], names=["block", "keys", "sums", "n"])

        held, block, total = None, None, {}
        for batch in batches:
            for name, lrows, rrows in zip(*(batch.column(c) for c in ("block", "lrows", "rrows")), strict=True):
                if name.as_py() != held:
                    if total:
                        yield told()
                    held, block, total = name.as_py(), _unpacked(lrows.values), {}
                _add_distances(total, block, _unpacked(rrows.values))
        if total:
            yield told()

    def finish(block: pa.Table, parts: pa.Table) -> pa.Table:
        rows, total = _unpacked(block.column("rows").combine_chunks().flatten()), {}
        for part in parts.to_pylist():
            keys = np.frombuffer(part["keys"], np.int32).reshape(-1, 2)
            sums, n = (np.frombuffer(part[c], t).reshape(len(keys), -1) for c, t in (("sums", np.float64), ("n", np.int32)))
            for key, found in zip(map(tuple, keys.tolist()), np.stack([sums, n], 1), strict=True):
                total[key] = total[key] + found if key in total else found
        return find(rows, total)

    for first in range(0, n_left, at_once):
        here = left.where(F.col("block").between(first, first + at_once - 1))
        with shuffles_removed(spark):
            pairs = here.select("block", F.col("rows").alias("lrows")).repartitionById(min(at_once, n_left), F.col("block") - first).crossJoin(
                right.select(F.col("rows").alias("rrows"), F.col("block").alias("right")).repartitionById(passing, F.col("right") % passing)
                .hint("shuffle_replicate_nl"))
            sums = pairs.select("block", "lrows", "rrows").mapInArrow(task, "block int, keys binary, sums binary, n binary")
            here.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(finish, schema).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def shared_label_distance_sums(points: DataFrame, methods: list[str], block_rows: int = BLOCK_ROWS,
                               round_sums: int = ROUND_SUMS) -> DataFrame:
    """``(method, video_id, label, other_label, dist_sum, n)`` for many labelings at once.

    ``points``: ``video_id, vec, labels, scored`` where ``labels[m]`` is the
    video's cluster under ``methods[m]`` (-2 if unlabelled there) and
    ``scored[m]`` says whether the video is scored for that method. Each
    block pair computes its distances once and reuses them for every
    labeling, so a k scan costs one distance pass instead of one per k. Only
    videos that are scored under some method form left blocks: scoring a sample
    of fixed size takes work in proportion to the videos.
    """
    def find(block: tuple, total: Sums) -> pa.Table:
        ids, _, labels, scored = block
        tables = []
        for (m, other), (sums, n) in total.items():
            i = np.flatnonzero(scored[:, m] & (labels[:, m] != -2) & (n > 0))
            tables.append(pa.table({"method": pa.array([methods[m]] * len(i), pa.string()), "video_id": ids.take(pa.array(i)),
                                    "label": labels[i, m].astype(np.int32), "other_label": np.full(len(i), other, np.int32),
                                    "dist_sum": sums[i], "n": n[i].astype(np.int64)}))
        return pa.concat_tables(tables)

    found = _found_in_blocks(points, len(methods), find, "method string, video_id string, label int, other_label int, dist_sum double, n long",
                             block_rows, round_sums)
    return found.groupBy("method", "video_id", "label", "other_label").agg(F.sum("dist_sum").alias("dist_sum"), F.sum("n").alias("n"))


def silhouette_values(points: DataFrame, methods: list[str], block_rows: int = BLOCK_ROWS, round_sums: int = ROUND_SUMS) -> DataFrame:
    """``(method, video_id, label, s)`` of the scored ``points`` (as for ``shared_label_distance_sums``).

    ``s = (b - a) / max(a, b)``, from the mean distance ``a`` to the own cluster
    and the least one, ``b``, to another; 0 for singletons or when max(a, b) = 0.
    Rows of one video count as one.
    """
    def find(block: tuple, total: Sums) -> pa.Table:
        ids, _, labels, scored = block
        _, one, video = np.unique(ids.to_numpy(zero_copy_only=False).astype(str), return_index=True, return_inverse=True)
        tables = []
        for m, method in enumerate(methods):
            a, b = np.full(len(one), np.nan), np.full(len(one), np.nan)
            for (_, other), found in ((k, f) for k, f in total.items() if k[0] == m):
                sums, n = (np.bincount(video, x, len(one)) for x in found)
                mean = np.divide(sums, n, out=np.full(len(one), np.nan), where=n > 0)
                own = labels[one, m] == other
                a[own], b[~own] = mean[own], np.fmin(b, mean)[~own]
            most = np.maximum(a, b)
            s = np.divide(b - a, most, out=np.zeros(len(one)), where=most > 0)
            i = np.flatnonzero(scored[one, m] & (labels[one, m] != -2))
            tables.append(pa.table({"method": pa.array([method] * len(i), pa.string()), "video_id": ids.take(pa.array(one[i])),
                                    "label": labels[one[i], m].astype(np.int32), "s": s[i]}))
        return pa.concat_tables(tables)

    return _found_in_blocks(points, len(methods), find, "method string, video_id string, label int, s double", block_rows, round_sums)
