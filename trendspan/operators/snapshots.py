"""Row-level operators on the snapshot table: filters, windows, dedupe and merge.

All of them keep snapshot rows unchanged and either drop rows or add columns.
Per-video work is partitioned by ``video_id``; per-snapshot work by the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspan.functions.columns import hours_between

KEY = ["video_id", "snapshot_ts"]


def keyed(snaps: DataFrame) -> DataFrame:
    """Rows with both a video id and a snapshot time (the rest cannot be placed)."""
    return snaps.where(F.col("video_id").isNotNull() & F.col("snapshot_ts").isNotNull())


def video_order(order_col: str = "ingest_seq") -> list[Column]:
    """A video's rows in time order, arrival breaking ties."""
    return [F.col("snapshot_ts").asc(), F.col(order_col).asc()]


def drop_undated(snaps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (dated, undated). Undated rows have a NULL ``snapshot_ts``."""
    return snaps.where(F.col("snapshot_ts").isNotNull()), snaps.where(F.col("snapshot_ts").isNull())


def recent_days(snaps: DataFrame, n_days: int | None = 30) -> DataFrame:
    """Dated rows with ``snapshot_ts >= max(snapshot_ts) - n_days`` (inclusive).

    ``n_days`` of 0 or None keeps every dated row. The cutoff is computed
    first and applied as a literal, so the filter reaches the Parquet scan.
    """
    dated = snaps.where(F.col("snapshot_ts").isNotNull())
    if not n_days:
        return dated
    latest = snaps.agg(F.max("snapshot_ts").alias("m")).first()["m"]
    if latest is None:
        return dated
    cutoff = F.lit(latest) - F.make_dt_interval(F.lit(n_days))
    return dated.where(F.col("snapshot_ts") >= cutoff)


def with_video_row_count(snaps: DataFrame, name: str = "_n_rows") -> DataFrame:
    """Add each video's row count (repeats counting) as a window aggregate."""
    return snaps.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy("video_id")))


def min_observations(snaps: DataFrame, min_obs: int = 2) -> DataFrame:
    """Rows of videos with at least ``min_obs`` rows, NULL ids and times ignored.

    A window count keeps the rows partitioned by ``video_id`` for the
    per-video work that usually follows, so no second shuffle is needed.
    """
    counted = with_video_row_count(keyed(snaps))
    return counted.where(F.col("_n_rows") >= min_obs).drop("_n_rows")


def singleton_videos(snaps: DataFrame) -> DataFrame:
    """Videos seen in exactly one row, with that row's time, rank, views and title."""
    counted = with_video_row_count(keyed(snaps))
    return counted.where(F.col("_n_rows") == 1).select(
        "video_id", "snapshot_ts", "trending_rank", "view_count", "title")


def rank_in_snapshot(rows: DataFrame, group: list[str], order: list[Column]) -> Column:
    """Rank 1..n by views descending within ``group``, ties by ``order``."""
    w = Window.partitionBy(*group).orderBy(F.col("view_count").desc_nulls_last(), *order)
    return F.row_number().over(w)


def first_per_key(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first by ``order``. Rows are returned unchanged.

    ``row_number`` over a window keeps a deterministic winner, unlike
    ``dropDuplicates``; AQE splits a skewed key's partition if needed.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedupe_snapshots(snaps: DataFrame) -> DataFrame:
    """One row per (video_id, snapshot_ts): the first arrival (lowest ingest_seq).

    Idempotent: the winner of a key is the same when run again on the result.
    """
    return first_per_key(keyed(snaps), KEY, [F.col("ingest_seq").asc()])


def view_deltas(snaps: DataFrame) -> DataFrame:
    """Per row: hours (``dh``) and views (``dv``) since the video's previous row.

    ``vph = dv / dh`` when ``dh > 0``. The first row of a video has NULLs.
    """
    rows = keyed(snaps)
    w = Window.partitionBy("video_id").orderBy(*video_order())
    prev_ts = F.lag("snapshot_ts").over(w)
    prev_v = F.lag("view_count").over(w)
    out = rows.select(
        "ingest_seq", "video_id", "snapshot_ts",
        hours_between(F.col("snapshot_ts"), prev_ts).alias("dh"),
        (F.col("view_count") - prev_v).alias("dv"),
    )
    return out.withColumn(
        "vph", F.when(F.col("dh") > 0, F.col("dv") / F.col("dh")).cast("double"))


def snapshot_grid(kept: DataFrame) -> DataFrame:
    """Distinct snapshot times of ``kept`` rows numbered 0..n-1 in time order.

    The distinct step is a partial aggregation, so only one row per run and
    partition is shuffled. The numbering window sees one row per collector
    run, a table bounded by the polling schedule, not by the data volume.
    """
    times = kept.select("snapshot_ts").where(F.col("snapshot_ts").isNotNull()).distinct()
    return times.select(
        "snapshot_ts",
        (F.row_number().over(Window.orderBy("snapshot_ts")) - 1).cast("int").alias("idx"),
    )


def first_observed(snaps: DataFrame, columns: list[str], order_col: str = "ingest_seq") -> DataFrame:
    """Per video, the earliest non-NULL value of each column (values may come from different rows)."""
    rows = keyed(snaps)
    order = F.struct(F.col("snapshot_ts"), F.col(order_col))
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in columns]
    return rows.groupBy("video_id").agg(*aggs)


def normalized_trajectories(snaps: DataFrame) -> DataFrame:
    """Per row: hours since the video's first row, and views over the video's maximum.

    When the maximum is not positive the views are kept as they are.
    """
    rows = keyed(snaps)
    w = Window.partitionBy("video_id")
    first_ts = F.min("snapshot_ts").over(w)
    max_v = F.max("view_count").over(w)
    view = F.col("view_count").cast("double")
    return rows.select(
        "ingest_seq", "video_id", "snapshot_ts",
        hours_between(F.col("snapshot_ts"), first_ts).alias("hours_in"),
        F.when(max_v > 0, view / max_v).otherwise(view).alias("view_norm"),
    )


def merge_snapshots(sources: list[tuple[DataFrame, int, str]], columns: list[str],
                    priority_as: str | None = None) -> DataFrame:
    """Union snapshot sources and keep one row per (video_id, snapshot_ts).

    ``sources`` holds ``(rows, priority, origin_col)``: each source has a
    numeric origin column (a file or run id) and a position column ``_pos``.
    The kept row has the lowest priority, then origin, then position; its
    priority is returned as column ``priority_as`` if that is given.
    """
    parts = []
    for rows, priority, origin in sources:
        parts.append(rows.select(
            *columns,
            F.lit(priority).alias("_priority"),
            F.col(origin).cast("bigint").alias("_origin"),
            F.col("_pos").cast("bigint").alias("_pos"),
        ))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    order = [F.col("_priority").asc(), F.col("_origin").asc(), F.col("_pos").asc()]
    source = [F.col("_priority").alias(priority_as)] if priority_as else []
    return first_per_key(keyed(union), KEY, order).select(*columns, *source)
