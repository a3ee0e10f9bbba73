"""The trie of all beginnings that conversations share, as one row for each node.

Turns become ids, and each run of ``BLOCK`` turns one row with an id column
for each place. ``ROLLUP`` over these columns counts all beginnings at once.
Longer conversations go on in further blocks, grouped below the node at which
the block before ended. That node is known from the ids before it, so all
blocks are counted together, not one after the other.

A node belongs to the smallest conversation in it. Going down a conversation,
the nodes are others' at first and its own from some depth on. What a node's
subtree holds is then a sum over the node's conversations, which a second
``ROLLUP`` takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .digests import ids_sha256
from .tables import numbered

#: Turns in one row, each with an id column of its own.
BLOCK = 8
#: Blocks of one conversation that a window holds at most.
STRETCH = 1024

_TURNS = [f"t{i}" for i in range(1, BLOCK + 1)]
#: Every beginning that ends in a block: its conversations, the smallest one, and what they add to its subtree.
BEGINNINGS = f"""
SELECT block, above, {", ".join(_TURNS)}, {BLOCK} - bit_count(grouping_id()) AS place,
       count(*) AS n_convs, min(owner) AS owner, sum(leaf) AS n_leaves,
       array(sum(shared), {", ".join(f"sum(greatest(0, shared - {t}.before))" for t in _TURNS)}) AS saved
FROM {{blocks}}
GROUP BY block, above, ROLLUP ({", ".join(_TURNS)})
"""


def _joined(ids: list[Column]) -> Column:
    """The id of a beginning: its turns' ids, which depend on their places, combined by XOR."""
    out = {f: F.lit(0).cast("long") for f in "ab"}
    for i in ids:
        out = {f: out[f].bitwiseXOR(F.coalesce(i[f], F.lit(0).cast("long"))) for f in "ab"}
    return F.struct(out["a"].alias("a"), out["b"].alias("b"))


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``BLOCK`` turns: (conv_id, block, above, t1...), and the conversation's bytes and end.

    A turn's id is 128 bits of hash and the text bytes before it. ``above`` is
    the node at which the block before ended.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.octet_length(text).cast("long").alias("bytes"),
        *[F.xxhash64(F.lit(seed), role, text).alias(name) for name, seed in (("a", 1), ("b", 2))])
    rows = numbered(said, ["conv_id", "turn", "a", "b"], "n")
    begins = rows.groupBy("conv_id").agg(F.min("n").alias("begin"))
    place = F.col("n") - F.col("begin")
    slot = F.pmod(place, F.lit(BLOCK)) + 1
    turn = F.struct(*[F.xxhash64(place, f).alias(f) for f in "ab"], "bytes")
    filled = (rows.join(begins, "conv_id").withColumn("block", F.floor(place / BLOCK)).groupBy("conv_id", "block")
              .agg(*[F.max(F.when(slot == i, turn)).alias(t) for i, t in enumerate(_TURNS, 1)])
              .withColumn("own", _joined([F.col(t) for t in _TURNS]))
              .withColumn("size", sum((F.coalesce(F.col(t)["bytes"], F.lit(0)) for t in _TURNS), F.lit(0).cast("long")))
              .withColumn("stretch", F.floor(F.col("block") / STRETCH)))

    def totals(window) -> Column:
        return F.struct(*[F.coalesce(F.bit_xor(F.col("own")[f]).over(window), F.lit(0).cast("long")).alias(f) for f in "ab"],
                        F.coalesce(F.sum("size").over(window), F.lit(0).cast("long")).alias("size"))

    before = (Window.unboundedPreceding, -1)
    filled = checkpointed(filled)
    stretches = (filled.groupBy("conv_id", "stretch").agg(
        F.struct(*[F.bit_xor(F.col("own")[f]).alias(f) for f in "ab"]).alias("own"), F.sum("size").alias("size"))
        .select("conv_id", "stretch", totals(Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(*before)).alias("far")))
    near = totals(Window.partitionBy("conv_id", "stretch").orderBy("block").rowsBetween(*before))
    placed = (conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
              .join(filled.withColumn("near", near).join(stretches, ["conv_id", "stretch"]), "conv_id", "left")
              .withColumn("block", F.coalesce("block", F.lit(0).cast("long")))
              .withColumn("above", _joined([F.col("near"), F.col("far")]))
              .withColumn("before", F.coalesce(F.col("near")["size"] + F.col("far")["size"], F.lit(0).cast("long"))))
    columns, before = [], F.col("before")
    for t in _TURNS:
        columns.append(F.when(F.col(t).isNotNull(), F.struct(F.col(t)["a"].alias("a"), F.col(t)["b"].alias("b"), before.alias("before"))).alias(t))
        before = before + F.coalesce(F.col(t)["bytes"], F.lit(0))
    return placed.select("conv_id", "block", "above", *columns, before.alias("bytes"))


def _beginnings(blocks: DataFrame) -> DataFrame:
    """The nodes: (path, above_path, depth, before) and the sums of ``BEGINNINGS``."""
    found = blocks.sparkSession.sql(BEGINNINGS, blocks=blocks)
    ids = [F.col(t) for t in _TURNS]
    path = F.array(*[_joined([F.col("above"), *ids[:i]]) for i in range(BLOCK + 1)])
    last = F.when(F.col("place") > 0, F.array(*ids)[F.greatest(F.col("place") - 1, F.lit(0))])
    return (found.withColumn("last", last).where("last is not null or (place = 0 and block = 0)").select(
        path[F.col("place")].alias("path"),
        F.when(F.col("place") > 0, path[F.greatest(F.col("place") - 1, F.lit(0))]).alias("above_path"),
        (F.col("block") * BLOCK + F.col("place")).cast("long").alias("depth"),
        F.coalesce(F.col("last")["before"], F.lit(0)).alias("before"),
        "n_convs", "owner", "n_leaves", F.col("saved")[F.col("place")].alias("saved_bytes")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (depth 0) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns follow
    ``turn``, nulls first, and ties a hash of role and text; repeated rows are
    repeated turns. A null role or text is empty. Rows without a ``conv_id``
    belong to no conversation. ``conversations`` may name all ``conv_id``s,
    those without turns too. Without conversations there are no rows.

    Columns: ``conv_id``, the smallest conversation that begins so, and
    ``depth`` name the node; ``parent_conv_id``, ``n_convs``, ``n_children``;
    ``n_leaves``, the nodes without children in its subtree; ``saved_bytes``,
    the text bytes that its subtree does not repeat if every node is stored
    once; ``ends_sha256``, the hash of the conversations that end here.
    """
    blocks = checkpointed(_blocks(turns, turns if conversations is None else conversations))
    plain = blocks.withColumn("owner", F.struct("conv_id")).withColumn("leaf", F.lit(0)).withColumn("shared", F.lit(0))
    nodes = checkpointed(_beginnings(plain).select("path", "above_path", "depth", "before", "owner.conv_id"))

    children = nodes.where("depth > 0").groupBy(F.col("above_path").alias("path")).agg(F.count("*").alias("n_children"))
    tops = (nodes.join(children, "path", "left").groupBy("conv_id").agg(
        F.min(F.struct("depth", "above_path", "before")).alias("top"),
        F.max(F.struct("depth", F.col("n_children").isNull().cast("int").alias("leaf")))["leaf"].alias("leaf")))
    parents = nodes.select(F.col("path").alias("above_path"), F.col("conv_id").alias("parent"))
    tops = checkpointed(tops.select("conv_id", "leaf", "top.*").join(parents, "above_path", "left")
                        .select("conv_id", "leaf", F.col("depth").alias("own_from"), F.col("before").alias("shared"), "parent"))

    # a conversation without nodes of its own repeats another one, or its beginning, as a whole
    sizes = blocks.groupBy("conv_id").agg(F.max(F.struct("block", "bytes", _joined([F.col("above"), *map(F.col, _TURNS)]).alias("path"))).alias("end"))
    known = sizes.join(tops, "conv_id", "left").select(
        "conv_id", F.struct("conv_id", "own_from", "parent").alias("owner"), F.coalesce("leaf", F.lit(0)).alias("leaf"),
        F.coalesce("shared", "end.bytes").alias("shared"))
    ends = ids_sha256(sizes.select("end.path", "conv_id"), "path", "conv_id")
    return (_beginnings(blocks.join(known, "conv_id")).join(children, "path", "left").join(ends, "path", "left").select(
        "owner.conv_id", "depth",
        F.when(F.col("depth") > F.col("owner.own_from"), F.col("owner.conv_id")).otherwise(F.col("owner.parent")).alias("parent_conv_id"),
        "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves", "saved_bytes",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
