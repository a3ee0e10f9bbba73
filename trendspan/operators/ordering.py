"""Global positions 1..n in a sort order, without a single-partition window.

Rows are range-partitioned on the sort key and checkpointed (so every pass
sees the same partitioning); each partition's row count becomes an offset
from a table with one row per partition, and a row's position is its offset
plus its rank inside its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspan.session import checkpointed

#: Rank error of the sketches that bracket exact percentiles is one in so many rows. One task merges the sketches
#: of all partitions, and their size grows with this number.
SKETCH_ACCURACY = 5_000


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (which must be total)."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).withColumn("_pid", F.spark_partition_id())
    ranged = checkpointed(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: the running sum runs on a tiny table.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    out = ranged.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_off") + local).cast("bigint"))
    return out.drop("_pid", "_off")


def interpolated_percentile(positioned: DataFrame, value: str, q: float, n: int,
                            position: str = "position") -> float | None:
    """Percentile ``q`` with linear interpolation, from rows already numbered 1..n."""
    if n == 0:
        return None
    h = (n - 1) * q
    lo, hi = int(h) + 1, min(int(h) + 2, n)
    rows = {r[position]: r[value] for r in
            positioned.where(F.col(position).isin(lo, hi)).select(position, value).collect()}
    v_lo, v_hi = rows[lo], rows[hi]
    return v_lo + (h - int(h)) * (v_hi - v_lo)


def order_statistics(df: DataFrame, cols: list[str], probs: list[float],
                     accuracy: int = SKETCH_ACCURACY) -> dict[str, list[tuple[float, float, float]]]:
    """The exact values on both sides of each percentile, and the share of the upper one.

    NULLs are skipped and NaN is the largest value; a column without values has
    no entry. A mergeable sketch brackets each wanted rank, and only the
    distinct values inside a bracket (about 4 / ``accuracy`` of the rows) are
    sorted, so no task holds a column. A bracket that misses its rank is widened.
    """
    if not cols:
        return {}
    counts = df.agg(*[F.count(c).alias(c) for c in cols]).first()
    ranks = {(c, p): int((counts[c] - 1) * p) for c in cols if counts[c] for p in probs}
    found: dict[tuple[str, float], tuple[float, float]] = {}
    margin = 2 / accuracy
    while open_slots := [s for s in ranks if s not in found]:
        ends = {s: ((ranks[s] + 1) / counts[s[0]] - margin, (ranks[s] + 2) / counts[s[0]] + margin) for s in open_slots}
        wanted = {c: [s for s in open_slots if s[0] == c] for c, _ in open_slots}
        found_ends = df.agg(*[F.percentile_approx(c, [min(max(e, 0.0), 1.0) for s in slots for e in ends[s]], accuracy).alias(c)
                              for c, slots in wanted.items()]).first()
        sketch = [found_ends[c][2 * (k := wanted[c].index((c, p))):2 * k + 2] for c, p in open_slots]
        low, inside = [], []
        for i, (c, p) in enumerate(open_slots):
            under = F.col(c) < sketch[i][0] if ends[c, p][0] > 0 else F.lit(False)
            over = F.col(c) > sketch[i][1] if ends[c, p][1] < 1 else F.lit(False)
            low.append(F.count(F.when(under, 1)).alias(f"_{i}"))
            inside.append(F.when(F.col(c).isNotNull() & ~under & ~over,
                                 F.struct(F.lit(i).alias("slot"), F.col(c).cast("double").alias("value"))))
        below = df.agg(*low).first()
        values = (df.select(F.explode(F.array_compact(F.array(*inside))).alias("v")).groupBy("v.slot", "v.value")
                  .agg(F.count(F.lit(1)).alias("n")))
        upto = F.sum("n").over(Window.partitionBy("slot").orderBy("value"))
        first = F.array(*[F.lit(ranks[s] - below[i]) for i, s in enumerate(open_slots)])[F.col("slot")]
        near: dict[int, list] = {}
        for r in (values.withColumn("upto", upto).where((F.col("upto") > first) & (F.col("upto") - F.col("n") < first + 2))
                  .orderBy("slot", "value").collect()):
            near.setdefault(r["slot"], []).append(r)
        for i, s in enumerate(open_slots):
            at, last = ranks[s] - below[i], counts[s[0]] - 1 - below[i]
            pair = [next((r["value"] for r in near.get(i, []) if r["upto"] > k), None) for k in (at, min(at + 1, last))]
            if at >= 0 and None not in pair:
                found[s] = (pair[0], pair[1])
        margin *= 16
    return {c: [(*found[c, p], (counts[c] - 1) * p - ranks[c, p]) for p in probs] for c in cols if counts[c]}


def between(low: float, high: float, share: float) -> float:
    """Linear interpolation; equal ends give exactly that value."""
    return low if low == high else low + share * (high - low)


def running_totals(df: DataFrame, group: str, order: str, sums: list[str], partitions: int | None = None) -> DataFrame:
    """Replace each column of ``sums`` by its total up to and including the row, within ``group`` by ``order``.

    ``(group, order)`` must be unique. A group may span partitions: what the
    partitions before hold comes from a table with one row for each group and partition.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(df.repartitionByRange(n_parts, group, order).withColumn("_pid", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy(group, "_pid").agg(*[F.sum(c).alias(c) for c in sums]).select(
        group, "_pid", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in sums])
    local = Window.partitionBy("_pid", group).orderBy(order)
    return ranged.join(F.broadcast(carried), [group, "_pid"]).select(
        *[(F.col(f"_{c}") + F.sum(c).over(local)).alias(c) if c in sums else F.col(c) for c in df.columns])


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, name: str,
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = max of ``value_col`` over rows with a strictly lower ``order_col``.

    Range partitions on ``order_col`` (equal keys share a partition); the
    maximum of all earlier partitions comes from a one-row-per-partition
    table, the rest from a running window inside the partition.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(df.repartitionByRange(n_parts, F.col(order_col)).withColumn("_pid", F.spark_partition_id()))
    part_max = ranged.groupBy("_pid").agg(F.max(value_col).alias("_pmax"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = part_max.select("_pid", F.max("_pmax").over(before).alias("_carry"))
    local = F.max(value_col).over(
        Window.partitionBy("_pid").orderBy(F.col(order_col)).rangeBetween(Window.unboundedPreceding, -1))
    out = ranged.join(F.broadcast(carried), "_pid").withColumn(
        name, F.greatest(F.col("_carry"), local))
    return out.drop("_pid", "_carry")
