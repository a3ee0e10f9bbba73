"""Hashes of long ordered lists that no task ever holds whole."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import numbered

#: Ids joined to one text before a group's texts are hashed one after the other.
IDS_PER_PIECE = 1024


def joined_sha256(pieces: DataFrame, key: str, order: list[str], piece: str, separator: str) -> DataFrame:
    """Rows (key, sha256): lowercase SHA-256 of each group's texts in ``piece``, joined by ``separator`` in ``order``.

    Rows of a group follow each other through one task, which keeps only the
    hash's state, so a group of any size needs little memory. Null keys form a
    group; an empty table gives no rows.
    """
    kind = pieces.schema[key].dataType.simpleString()
    rows = (pieces.select(F.col(key).alias("key"), *order, F.col(piece).cast("binary").alias("piece"))
            .repartition("key").sortWithinPartitions("key", *order).select("key", "piece"))
    between = separator.encode()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for k, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if state is None or k != now:
                    if state is not None:
                        done.append((now, state.hexdigest()))
                    now, state = k, hashlib.sha256()
                else:
                    state.update(between)
                state.update(text)
            yield ended(done, batch.schema.field(0).type)
            key_type = batch.schema.field(0).type
        if state is not None:
            yield ended([(now, state.hexdigest())], key_type)

    def ended(done: list[tuple[object, str]], key_type: pa.DataType) -> pa.RecordBatch:
        return pa.record_batch([pa.array([k for k, _ in done], key_type), pa.array([h for _, h in done], pa.string())],
                               names=["key", "sha256"])

    return rows.mapInArrow(task, f"key {kind}, sha256 string").withColumnRenamed("key", key)


def ids_sha256(members: DataFrame, key: str, id_column: str) -> DataFrame:
    """Rows (key, sha256): the hash of each group's ids in decimals, ascending and joined by commas."""
    placed = numbered(members.select(key, id_column), [key, id_column], "_place")
    pieces = (placed.groupBy(key, F.floor(F.col("_place") / IDS_PER_PIECE).alias("_part"))
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list(id_column)), lambda i: i.cast("string")), ",").alias("_ids")))
    return joined_sha256(pieces, key, ["_part"], "_ids", ",")
