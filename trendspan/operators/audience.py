"""What the chart says about audiences: daily view gains, rising tags and channels' records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspan.operators.mining import tag_baskets
from trendspan.operators.snapshots import KEY, first_observed, keyed



def daily_view_gains(snaps: DataFrame) -> DataFrame:
    """``(day, category_id, videos, views_gained)``: views that charting videos gained on each UTC day.

    Snapshots come at odd times, so the change between two counts of a video is
    spread evenly over the time between them and dealt to the days it touches. Of
    rows with the same time the first arrival counts, and times without a count
    are passed over. A video without a category is ``unknown``.

    All of a video's rows meet in one shuffle, which serves the first arrivals,
    the pairs of counts and the join with the category.
    """
    rows = keyed(snaps).select(*KEY, "view_count", "ingest_seq").repartition("video_id")
    counts = (rows.groupBy(*KEY).agg(F.min_by("view_count", "ingest_seq").alias("views")).where("views is not null"))
    in_time = Window.partitionBy("video_id").orderBy("snapshot_ts")
    spans = counts.select(
        "video_id", F.lag("snapshot_ts").over(in_time).alias("start"), F.col("snapshot_ts").alias("end"),
        (F.col("views") - F.lag("views").over(in_time)).alias("gain")).where("start is not null")
    last_day = F.to_date(F.timestamp_micros(F.unix_micros("end") - 1))  # an end at midnight does not touch its day
    days = spans.withColumn("day", F.explode(F.sequence(F.to_date("start"), last_day)))
    midnight, next_midnight = (F.unix_micros(F.date_add("day", i).cast("timestamp")) for i in (0, 1))
    start, end = F.unix_micros("start"), F.unix_micros("end")
    part = (F.least(end, next_midnight) - F.greatest(start, midnight)) / (end - start)
    per_video = days.groupBy("video_id", "day").agg(F.sum(F.col("gain") * part).alias("gained"))
    category = first_observed(snaps, ["category_id"])
    return (per_video.join(category, "video_id")
            .groupBy("day", F.coalesce("category_id", F.lit("unknown")).alias("category_id"))
            .agg(F.count(F.lit(1)).alias("videos"), F.sum("gained").alias("views_gained")))


def rising_tags(snaps: DataFrame, n: int = 10) -> DataFrame:
    """``(week, rank, tag, videos, share, rise)``: the ``n`` tags that gained most ground in each week.

    A tag's share is the part of the week's charting videos that have it, and its
    rise is what the share gained since the calendar week before. A week that
    follows one without snapshots has no rows. A video's tags are those it was
    first seen with. Rises are compared to 9 decimals; ties go to the tag with more videos, then by name.
    """
    charting = keyed(snaps).select("video_id", F.date_trunc("week", "snapshot_ts").alias("week")).distinct()
    tags = tag_baskets(snaps, min_obs=1).select("video_id", F.array_distinct("items").alias("tags"))
    weeks = charting.groupBy("week").agg(F.count(F.lit(1)).alias("charting"))  # one row for each week
    shares = (charting.join(tags, "video_id").select("week", F.explode("tags").alias("tag"))
              .groupBy("week", "tag").agg(F.count(F.lit(1)).alias("videos"))
              .join(F.broadcast(weeks), "week").withColumn("share", F.col("videos") / F.col("charting")))
    next_week = F.col("week") + F.make_dt_interval(F.lit(7))
    before = shares.select(next_week.alias("week"), "tag", F.col("share").alias("share_before"))
    rises = (shares.join(F.broadcast(weeks.select(next_week.alias("week"))), "week", "left_semi")
             .join(before, ["week", "tag"], "left")
             .withColumn("rise", F.col("share") - F.coalesce("share_before", F.lit(0.0))).where("rise > 0"))
    order = Window.partitionBy("week").orderBy(F.round("rise", 9).desc(), F.col("videos").desc(), F.col("tag"))
    return rises.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "week", "rank", "tag", "videos", "share", "rise")


def creator_scorecard(snaps: DataFrame, archetypes: DataFrame) -> DataFrame:
    """One row per channel: its charting videos, how long they last, and the archetype that prevails.

    ``archetypes`` has ``(video_id, archetype)``. A video belongs to the first
    channel it was seen with; videos without one are left out. A channel bears its latest title.
    ``median_days`` is over its videos' charting days, and ``top_share`` a part of the ``named`` videos.
    """
    rows = keyed(snaps)
    first = F.struct("snapshot_ts", "ingest_seq")
    videos = rows.groupBy("video_id").agg(
        F.min_by("channel_id", F.when(F.col("channel_id").isNotNull(), first)).alias("channel_id"),
        F.min("trending_rank").alias("best_rank"), F.count_distinct(F.to_date("snapshot_ts")).alias("days"),
    ).where("channel_id is not null").join(archetypes.select("video_id", "archetype"), "video_id", "left")
    record = videos.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"), F.min("best_rank").alias("best_rank"),
        F.percentile("days", F.lit(0.5)).alias("median_days"), F.count("archetype").alias("named"))
    top = (videos.where("archetype is not null").groupBy("channel_id", "archetype").agg(F.count(F.lit(1)).alias("n"))
           .groupBy("channel_id").agg(F.min_by("archetype", F.struct(-F.col("n"), "archetype")).alias("top_archetype"), F.max("n").alias("most")))
    titles = rows.where("channel_id is not null").groupBy("channel_id").agg(
        F.max_by("channel_title", F.when(F.col("channel_title").isNotNull(), first)).alias("channel_title"))
    return record.join(titles, "channel_id").join(top, "channel_id", "left").select(
        "channel_id", "channel_title", "videos", "best_rank", "median_days", "named", "top_archetype",
        (F.col("most") / F.col("named")).alias("top_share"))
