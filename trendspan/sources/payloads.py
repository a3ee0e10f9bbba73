"""Landed collector runs: raw chart and channel API bodies, one row per run.

Each payload row holds the chart body (``chart_json``, list position = rank)
and the channel lookup body (``channels_json``) of the same run. Flattening
parses both inside the row, so subscriber enrichment needs no join: every
chart item finds its channel among the run's own channel entries. All leaf
values are read as text and converted by native expressions, so one bad
value never voids a whole payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspan.functions import columns as X
from trendspan.schema import SNAPSHOT_FIELDS, conform

S = T.StringType()

ITEM = T.StructType([
    T.StructField("id", S),
    T.StructField("snippet", T.StructType([
        T.StructField(n, S) for n in (
            "title", "description", "channelId", "channelTitle", "categoryId",
            "publishedAt", "defaultAudioLanguage", "defaultLanguage")
    ] + [
        T.StructField("tags", T.ArrayType(S)),
        T.StructField("thumbnails", T.MapType(S, T.StructType([T.StructField("url", S)]))),
    ])),
    T.StructField("statistics", T.StructType([
        T.StructField(n, S) for n in ("viewCount", "likeCount", "commentCount")])),
    T.StructField("contentDetails", T.StructType([
        T.StructField(n, S) for n in ("duration", "definition", "caption", "licensedContent")])),
    T.StructField("status", T.StructType([T.StructField("madeForKids", S)])),
])
CHART = T.StructType([
    T.StructField("items", T.ArrayType(ITEM)),
    T.StructField("error", S),
])
CHANNELS = T.StructType([
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("id", S),
        T.StructField("statistics", T.StructType([T.StructField("subscriberCount", S)])),
    ]))),
])

#: Thumbnail sizes in order of preference.
THUMBNAIL_SIZES = ["maxres", "standard", "high", "medium", "default"]


def _is_object(text: Column) -> Column:
    """True when ``text`` parses as a JSON object."""
    return F.json_object_keys(text).isNotNull()


def parsed(payloads: DataFrame) -> DataFrame:
    """Add ``_chart`` / ``_channels`` structs and the run ``_status`` / ``_n_items``."""
    chart_ok = _is_object(F.col("chart_json"))
    chart = F.when(chart_ok, F.from_json("chart_json", CHART))
    has_error = F.coalesce(F.array_contains(F.json_object_keys("chart_json"), "error"), F.lit(False))
    n_items = F.coalesce(F.size(chart.getField("items")), F.lit(-1))
    status_ok = chart_ok & ~has_error & (n_items > 0)
    channels = F.when(_is_object(F.col("channels_json")), F.from_json("channels_json", CHANNELS))
    return payloads.select(
        "*",
        chart.alias("_chart"),
        channels.alias("_channels"),
        status_ok.alias("_ok"),
        F.when(~chart_ok, F.lit("chart body is not valid JSON"))
        .when(has_error, F.lit("chart body is an error object"))
        .when(n_items <= 0, F.lit("chart body has no items"))
        .otherwise(F.lit("ok")).alias("_message"),
        F.when(status_ok, n_items).otherwise(F.lit(0)).cast("bigint").alias("_n_items"),
    )


def integer_text(text: Column) -> Column:
    """Integer text to a long; anything else (fractions, words, blank) is NULL."""
    return F.when(F.trim(text).rlike(r"^[+-]?\d+$"), F.trim(text).try_cast("bigint"))


def boolean_text(text: Column) -> Column:
    """``true`` / ``false`` text (any case) to a boolean; anything else is NULL."""
    t = F.lower(F.trim(text))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def best_thumbnail(thumbs: Column) -> Column:
    """URL of the first size present among maxres, standard, high, medium, default."""
    return F.coalesce(*[
        F.when(F.coalesce(F.map_contains_key(thumbs, F.lit(s)), F.lit(False)),
               F.element_at(thumbs, F.lit(s)).getField("url"))
        for s in THUMBNAIL_SIZES])


def channel_subscribers(entries: Column, channel_id: Column) -> Column:
    """Subscriber count of ``channel_id`` among a run's channel entries.

    The last entry of a repeated channel wins; an absent or invalid count is
    -1; no entry (or no channel body) is NULL.
    """
    matches = F.filter(entries, lambda e: e.getField("id") == channel_id)
    last = F.try_element_at(matches, F.lit(-1))
    subs = F.coalesce(integer_text(last.getField("statistics").getField("subscriberCount")),
                      F.lit(-1).cast("bigint"))
    return F.when(channel_id.isNotNull() & (F.size(matches) > 0), subs)


def _item_columns(enrich: bool) -> list[Column]:
    it = F.col("_item")
    sn, st, cd = it.getField("snippet"), it.getField("statistics"), it.getField("contentDetails")
    subs = (channel_subscribers(F.col("_channels").getField("items"), sn.getField("channelId"))
            if enrich else F.lit(None).cast("bigint"))
    return [
        F.col("snapshot_ts"),
        X.ist_text(F.date_trunc("second", F.col("snapshot_ts"))).alias("snapshot_ts_ist"),
        (F.col("_pos") + 1).cast("int").alias("trending_rank"),
        it.getField("id").alias("video_id"),
        sn.getField("title").alias("title"),
        sn.getField("channelId").alias("channel_id"),
        sn.getField("channelTitle").alias("channel_title"),
        subs.alias("channel_subscriber_count"),
        sn.getField("categoryId").alias("category_id"),
        X.parse_instant(sn.getField("publishedAt")).alias("published_at"),
        cd.getField("duration").alias("duration_iso"),
        integer_text(st.getField("viewCount")).alias("view_count"),
        integer_text(st.getField("likeCount")).alias("like_count"),
        integer_text(st.getField("commentCount")).alias("comment_count"),
        F.coalesce(F.array_join(sn.getField("tags"), "|"), F.lit("")).alias("tags"),
        X.text_length(sn.getField("description")).alias("description_length"),
        sn.getField("defaultAudioLanguage").alias("default_audio_language"),
        sn.getField("defaultLanguage").alias("default_language"),
        boolean_text(it.getField("status").getField("madeForKids")).alias("made_for_kids"),
        cd.getField("definition").alias("definition"),
        boolean_text(cd.getField("caption")).alias("caption"),
        boolean_text(cd.getField("licensedContent")).alias("licensed_content"),
        best_thumbnail(sn.getField("thumbnails")).alias("thumbnail_url"),
        F.col("run_id").cast("bigint").alias("run_id"),
    ]


def flatten_charts(payloads: DataFrame, enrich: bool = True) -> DataFrame:
    """One snapshot row per chart item of every usable run, plus ``run_id``.

    With ``enrich`` the subscriber count comes from the same run's channel
    body; without it the column is NULL.
    """
    p = parsed(payloads).where(F.col("_ok"))
    items = p.select("run_id", "snapshot_ts", "_channels",
                     F.posexplode(F.col("_chart").getField("items")).alias("_pos", "_item"))
    out = items.select(*_item_columns(enrich))
    fields = SNAPSHOT_FIELDS + [("run_id", T.LongType())]
    return conform(out, fields)


def flatten_channels(payloads: DataFrame) -> DataFrame:
    """``run_id, snapshot_ts, channel_id, subscribers`` from each run's channel body.

    The last entry of a channel listed twice wins; a missing or bad count is -1.
    """
    p = payloads.select(
        "run_id", "snapshot_ts",
        F.when(_is_object(F.col("channels_json")), F.from_json("channels_json", CHANNELS)).alias("_c"))
    entries = p.select("run_id", "snapshot_ts",
                       F.posexplode(F.col("_c").getField("items")).alias("_pos", "_e"))
    rows = entries.select(
        "run_id", "snapshot_ts", "_pos",
        F.col("_e").getField("id").alias("channel_id"),
        F.coalesce(integer_text(F.col("_e").getField("statistics").getField("subscriberCount")),
                   F.lit(-1).cast("bigint")).alias("subscribers"),
    ).where(F.col("channel_id").isNotNull())
    return rows.groupBy("run_id", "channel_id").agg(
        F.first("snapshot_ts").alias("snapshot_ts"),
        F.max_by("subscribers", "_pos").alias("subscribers"),
    ).select(F.col("run_id").cast("bigint"), "snapshot_ts", "channel_id", "subscribers")


def enrich_subscribers(chart_rows: DataFrame, channel_rows: DataFrame) -> DataFrame:
    """Left lookup of each chart row's subscriber count in the same run's channels.

    Both sides are keyed by run; the join shuffles on ``(run_id, channel_id)``
    and AQE splits a hot key. Every chart row appears exactly once because
    ``channel_rows`` holds one row per ``(run_id, channel_id)``.
    """
    subs = channel_rows.select("run_id", "channel_id", F.col("subscribers").alias("_subs"))
    joined = chart_rows.join(subs, ["run_id", "channel_id"], "left")
    return joined.withColumn("channel_subscriber_count", F.col("_subs")).drop("_subs")


def run_log(payloads: DataFrame) -> DataFrame:
    """One audit row per landed run: ``run_id, run_ts_utc, status, message, rows_written``."""
    p = parsed(payloads)
    return p.select(
        F.col("run_id").cast("bigint").alias("run_id"),
        F.col("snapshot_ts").alias("run_ts_utc"),
        F.when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("fail")).alias("status"),
        F.col("_message").alias("message"),
        F.col("_n_items").alias("rows_written"),
    )
