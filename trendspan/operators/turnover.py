"""How the chart changes: turnover between runs, survival of videos, gaps in collection.

Rows are reduced per video first; what is ordered as a whole afterwards has one
row for each collector run or scheduled time, or for each hour of a cluster's
curve, so its size follows the polling schedule and not the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspan.operators.snapshots import keyed

#: Seconds between scheduled runs, and the first one of a UTC day (04:30).
RUN_PERIOD = 12 * 3600
RUN_OFFSET = 4 * 3600 + 30 * 60
#: Scheduled runs missed in a row that raise an alert.
ALERT_AFTER = 4


def chart_turnover(snaps: DataFrame) -> DataFrame:
    """Per snapshot time: videos on the chart, and those that entered, returned, left and stayed.

    A video that was on the previous snapshot stays, one that was only on
    earlier ones returns. Repeated rows count once. All of a video's rows meet
    in one shuffle, which serves the distinct step and the window.
    """
    rows = keyed(snaps).select("video_id", "snapshot_ts").repartition("video_id").distinct()
    seen = rows.withColumn("last_ts", F.lag("snapshot_ts").over(Window.partitionBy("video_id").orderBy("snapshot_ts")))
    moves = seen.groupBy("snapshot_ts", "last_ts").agg(F.count(F.lit(1)).alias("n"))
    in_time = Window.orderBy("snapshot_ts")
    runs = (moves.groupBy("snapshot_ts").agg(F.sum("n").alias("videos"), F.collect_list(F.struct("last_ts", "n")).alias("moves"))
            .withColumn("run_before", F.lag("snapshot_ts").over(in_time))
            .withColumn("videos_before", F.lag("videos").over(in_time)))

    def total(chosen) -> Column:
        return F.aggregate(F.filter("moves", chosen), F.lit(0).cast("bigint"), lambda acc, m: acc + m["n"])

    entered, stayed = total(lambda m: m["last_ts"].isNull()), total(lambda m: m["last_ts"] == F.col("run_before"))
    return runs.select(
        "snapshot_ts", "videos", entered.alias("entered"), (F.col("videos") - entered - stayed).alias("returned"),
        F.coalesce(F.col("videos_before") - stayed, F.lit(0)).cast("bigint").alias("departed"),
        (stayed / F.col("videos_before")).alias("kept_share"))


def survival_curves(snaps: DataFrame, labels: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per cluster, of how many hours videos last on the chart.

    A video lasts from its first to its last snapshot. One that is on the
    table's latest snapshot has not left yet: it counts as being at risk, never
    as departed. A row stands for each number of hours at which videos left.
    """
    spans = keyed(snaps).groupBy("video_id").agg(F.min("snapshot_ts").alias("first_ts"), F.max("snapshot_ts").alias("last_ts"))
    latest = keyed(snaps).agg(F.max("snapshot_ts")).first()[0]
    hours = F.floor((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / (3600 * 1_000_000))
    ends = (spans.join(labels, "video_id").groupBy("cluster", hours.alias("hours"))
            .agg(F.count(F.lit(1)).alias("videos"), F.count_if(F.col("last_ts") < F.lit(latest)).alias("departed")))
    longer = Window.partitionBy("cluster").orderBy(F.col("hours").desc())
    shorter = Window.partitionBy("cluster").orderBy("hours")
    at_risk = ends.withColumn("at_risk", F.sum("videos").over(longer)).where("departed > 0")
    return at_risk.select("cluster", "hours", "at_risk", "departed",
                          F.product(1 - F.col("departed") / F.col("at_risk")).over(shorter).alias("survival"))


def collection_gaps(run_log: DataFrame) -> DataFrame:
    """Per scheduled collector run: whether it worked, how late it was, and how many were missed in a row.

    A run belongs to the latest scheduled time at or before it. Scheduled times
    without any run between the first and the last that have one are ``missing``.
    """
    second = F.unix_seconds("run_ts_utc")
    runs = run_log.groupBy(F.floor((second - RUN_OFFSET) / RUN_PERIOD).alias("slot")).agg(
        F.count(F.lit(1)).alias("runs"), F.bool_or(F.col("status") == "ok").alias("ok"), F.min(second).alias("first"))
    slots = runs.agg(F.min("slot").alias("a"), F.max("slot").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b")).alias("slot"), F.col("a").alias("first_slot"))
    every = slots.join(runs, "slot", "left")
    start = F.col("slot") * RUN_PERIOD + RUN_OFFSET
    last_ok = F.max(F.when(F.col("ok"), F.col("slot"))).over(Window.orderBy("slot"))
    missed = F.col("slot") - F.coalesce(last_ok, F.col("first_slot") - 1)
    return every.select(
        F.timestamp_seconds(start).alias("scheduled_at"),
        F.when(F.col("ok"), "ok").when(F.col("runs") > 0, "fail").otherwise("missing").alias("status"),
        F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"), (F.col("first") - start).alias("delay_seconds"),
        missed.alias("missed_in_a_row"), (missed >= ALERT_AFTER).alias("alert"))
