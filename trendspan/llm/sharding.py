"""Split documents into shards of equal bytes along their metadata: a k-d tree.

A node is split at the weighted median of its widest dimension until each leaf
holds the target bytes. Documents with like metadata so share a shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .tables import numbered, read_table

#: A counting pass over a node tells this many leading bits of its keys apart.
BIN_BITS = 12
#: A row's place on a dimension is 31 bits; 32 bits that differ from row to row order equal places.
_PLACES, _TIES = 1 << 31, 1 << 32


def _name_place(column: str) -> Column:
    """A place for a name: equal names share it."""
    return F.when(F.col(column).isNull(), 0).otherwise(F.crc32(F.col(column).cast("string")) / F.lit(2))


def _size_place(column: str) -> Column:
    """A place for a size, on a logarithmic scale up to 2^40."""
    return F.log2(F.greatest(F.coalesce(F.col(column), F.lit(0)), F.lit(0)) + 1) / 40 * (_PLACES - 1)


def kd_tree_shards(rows: DataFrame, names: list[str], sizes: list[str], weight: str, identity: list[str],
                   target: int) -> DataFrame:
    """Add ``shard`` to every row: leaves of a k-d tree, each with about ``target`` total ``weight``.

    ``names`` are metadata columns whose equal values should stay together and
    ``sizes`` numeric ones; nulls have a place of their own. ``identity``
    tells rows apart and orders those with equal metadata, so a value that most
    rows share is split as well. Rows that agree in ``identity`` too stay
    together. An empty table gives an empty table.

    A median is found by counting weight in bins, and then in the bin that
    holds it, until that bin has one row. Nodes meet their rows by joins with
    small tables of one row for each node, and the driver sees no more than
    that. An existing column ``shard`` is replaced; other columns stay.
    """
    spark = rows.sparkSession
    dims = [_name_place(c) for c in names] + [_size_place(c) for c in sizes]
    tie = F.pmod(F.xxhash64(*identity), F.lit(_TIES))
    rows = checkpointed(rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns if c.lower() != "shard"]).alias("row"), F.col(weight).alias("w"),
        F.array(*[d.cast("long") for d in dims]).alias("dims"), tie.alias("tie"), F.lit(0).alias("shard")))
    total = rows.agg(F.sum("w")).first()[0] or 0
    nodes = {0: max(1, math.ceil(total / target))}  # a node's first leaf, and how many it becomes
    while any(n > 1 for n in nodes.values()):
        open_nodes = spark.createDataFrame([(i,) for i, n in nodes.items() if n > 1], "shard int")
        ends = {r["shard"]: r for r in rows.join(F.broadcast(open_nodes), "shard").groupBy("shard").agg(
            F.sum("w").alias("w"), *[f(F.col("dims")[d]).alias(f"{f.__name__}{d}")
                                     for d in range(len(dims)) for f in (F.min, F.max)]).collect()}
        widest = {i: max(range(len(dims)), key=lambda d, e=e: e[f"max{d}"] - e[f"min{d}"]) for i, e in ends.items()}
        key = F.col("dims")[F.col("dim")] * _TIES + F.col("tie")
        split = spark.createDataFrame(list(widest.items()), "shard int, dim int")
        cuts = _weighted_cuts(rows.join(F.broadcast(split), "shard").select("shard", "w", key.alias("key")),
                              {i: e["w"] * (nodes[i] // 2) / nodes[i] for i, e in ends.items()})
        moves = spark.createDataFrame([(i, widest[i], str(cut), i + nodes[i] // 2) for i, cut in cuts.items()],
                                      "shard int, dim int, cut string, right int")
        moves = moves.withColumn("cut", F.col("cut").cast("decimal(20,0)"))  # a cut may lie one above the greatest long
        rows = checkpointed(rows.join(F.broadcast(moves), "shard", "left").select(
            "row", "w", "dims", "tie", F.when(key >= F.col("cut"), F.col("right")).otherwise(F.col("shard")).alias("shard")))
        nodes = {first: n for i, was in nodes.items() for first, n in (
            ((i, was // 2), (i + was // 2, was - was // 2)) if i in cuts else ((i, 1),))}
    return rows.select("row.*", "shard")


def _weighted_cuts(held: DataFrame, below: dict[int, float]) -> dict[int, int]:
    """For each node the key under which the weight comes closest to ``below``; rows are (shard, w, key)."""
    searched = {i: (0, (1 << 63) - 1, 0.0) for i in below}  # least and greatest key, weight of the lesser keys
    cuts: dict[int, int] = {}
    place = F.struct("first", "last", "w", "upto")
    while searched:
        spans = held.sparkSession.createDataFrame(
            [(i, low, high, max(0, (high - low).bit_length() - BIN_BITS), under, float(below[i]))
             for i, (low, high, under) in searched.items()],
            "shard int, low long, high long, shift int, under double, below double")
        bins = (held.join(F.broadcast(spans), "shard").where("key between low and high")
                .groupBy("shard", "under", "below", F.expr("shiftright(key - low, shift)").alias("bin"))
                .agg(F.sum("w").cast("double").alias("w"), F.min("key").alias("first"), F.max("key").alias("last")))
        upto = F.col("under") + F.sum("w").over(Window.partitionBy("shard").orderBy("bin"))  # at most 4,096 bins each
        found = bins.withColumn("upto", upto).groupBy("shard").agg(F.coalesce(
            F.min_by(place, F.when(F.col("upto") >= F.col("below"), F.col("bin"))), F.max_by(place, "bin")).alias("bin"))
        for i, bin_ in found.collect():
            if bin_["first"] == bin_["last"]:
                with_it = below[i] - (bin_["upto"] - bin_["w"]) > bin_["upto"] - below[i]
                cuts[i] = bin_["first"] + with_it
                del searched[i]
            else:
                searched[i] = (bin_["first"], bin_["last"], bin_["upto"] - bin_["w"])
    return cuts


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Where each document goes: shards of near equal bytes, and a gapless slot in each.

    A document's size is the UTF-8 bytes of its text plus one; a null text has
    no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = checkpointed(rows)
    total = rows.agg(F.sum("size")).first()[0] or 1
    placed = kd_tree_shards(rows, ["lang", "source"], ["size"], "size", ["doc_id"], -(-total // shards))
    placed = numbered(placed, ["shard", "doc_id"], "_place")
    firsts = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("_place") - F.col("_first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
