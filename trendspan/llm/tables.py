"""Shared pieces of the corpus operators: table paths, gapless numbering, linked groups."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import checkpointed, new_work_dir, shuffles_removed


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet dataset of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def as_stored(schema: StructType) -> StructType:
    """The schema that a table written with ``schema`` has when it is read: everything may be null."""
    options = ("nullable", "containsNull", "valueContainsNull")
    return StructType.fromJson(json.loads(schema.json(), object_hook=lambda part: part | {k: True for k in options if k in part}))


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored_by(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """``df`` as a written table in ``buckets`` by ``key``: grouping and joining by ``key`` then move none of its rows."""
    spark, name = df.sparkSession, f"{key}s_{uuid.uuid4().hex}"
    with shuffles_removed(spark):
        df.write.bucketBy(buckets, key).option("compression", "zstd").option("path", new_work_dir(spark, f"{key}s")).saveAsTable(name)
    return spark.table(name)


def numbered(df: DataFrame, keys: Sequence[str | Column], name: str) -> DataFrame:
    """Add ``name``: the row's place, from 0 and without gaps, in the order of ``keys``.

    Rows are range-partitioned and sorted, each partition numbers its own, and
    only one count for each partition reaches the driver. No window holds all
    rows. The result is a written table, so the numbers stay as they are when
    an executor is lost. Rows with equal keys get different numbers.
    """
    spark = df.sparkSession
    ordered = (df.repartitionByRange(shuffle_partitions(spark), *keys).sortWithinPartitions(*keys)
               .withColumn("_row", F.monotonically_increasing_id()))
    table = checkpointed(ordered)
    part = F.shiftrightunsigned("_row", 33)
    before, total = [], 0
    for r in table.groupBy(part.alias("_part")).count().orderBy("_part").collect():
        before.append((r["_part"], total))
        total += r["count"]
    starts = spark.createDataFrame(before, "_part long, _before long")
    return (table.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1))
            .drop("_part", "_before", "_row"))


def linked_groups(links: DataFrame) -> DataFrame:
    """The least node reachable from each node: links (a, b) give rows (node, root).

    Every round points a node's larger neighbours, and then its smaller ones,
    at its least neighbour, until nothing changes. The number of rounds grows
    with the logarithm of the longest chain, and no round holds a group's
    members together. Each round is a written table.
    """
    def oriented(a: Column, b: Column) -> list[Column]:
        return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]

    edges = checkpointed(links.where("a != b").select(*oriented(F.col("a"), F.col("b"))).distinct())
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = checkpointed(edges.join(least, "a")
                             .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                       F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                             .select("e.a", "e.b").where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)")),
                        F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(edges.select("b", "b").distinct())
        seen = now
