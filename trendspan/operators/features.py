"""Per-video lifecycle and content features from the snapshot history.

``build_features`` turns each video's rows into 13 lifecycle features
(velocity, decay, retention, engagement) and 13 content features taken from
the first observed metadata. The plan is one shuffle on ``video_id``: the
row-count filter, the ordered windows and the final aggregate all share it.
The snapshot grid (one row per distinct run time) is the only other input; it
is broadcast after its size has been checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspan.functions import columns as X
from trendspan.operators.snapshots import keyed, snapshot_grid, dedupe_snapshots
from trendspan.schema import FEATURE_COLUMNS, FEATURE_TYPES
from trendspan.session import BROADCAST_MAX_ROWS

DECAY_WINDOW_HOURS = 48


def _grid_fits_broadcast(rows: DataFrame, max_rows: int) -> bool:
    """Estimate distinct run times from the one timestamp column (cheap to scan)."""
    est = rows.agg(F.approx_count_distinct("snapshot_ts").alias("n")).first()["n"]
    return est is not None and est <= max_rows


def lifecycle_rows(kept: DataFrame, grid: DataFrame, order_col: str = "ingest_seq") -> DataFrame:
    """Per-row window columns that the lifecycle aggregates read.

    ``kept`` must hold only rows of kept videos; ``grid`` maps each run time
    to its index.
    """
    rows = kept.join(grid, "snapshot_ts", "left")
    w = Window.partitionBy("video_id").orderBy(F.col("snapshot_ts").asc(), F.col(order_col).asc())
    w_all = Window.partitionBy("video_id")
    rows = rows.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.lag("snapshot_ts").over(w).alias("_prev_ts"),
        F.lag("view_count").over(w).alias("_prev_v"),
        F.lag("idx").over(w).alias("_prev_idx"),
        F.lag(X.utc_day("snapshot_ts")).over(w).alias("_prev_day"),
        F.count(F.lit(1)).over(w_all).alias("_n"),
        F.max("snapshot_ts").over(w_all).alias("_last_ts"),
    )
    dh = X.hours_between(F.col("snapshot_ts"), F.col("_prev_ts"))
    rows = rows.withColumn("_dh", dh).withColumn(
        "_vph", F.when(F.col("_dh") > 0, (F.col("view_count") - F.col("_prev_v")) / F.col("_dh")))
    # The peak interval: the first row (interval end) holding the largest velocity.
    rows = rows.withColumn("_peak", F.max("_vph").over(w_all))
    rows = rows.withColumn(
        "_peak_rn", F.min(F.when(F.col("_vph") == F.col("_peak"), F.col("_rn"))).over(w_all))
    return rows


def _at(cond: Column, value: Column) -> Column:
    """The value on the single row where ``cond`` holds, NULL kept."""
    return F.max(F.when(cond, value))


def lifecycle_aggregates() -> list[Column]:
    """The 13 lifecycle features as aggregates over ``lifecycle_rows``."""
    rn, n = F.col("_rn"), F.col("_n")
    views = F.col("view_count")
    # Velocity
    peak = F.max("_vph")
    mean = F.avg("_vph")
    first_pub = _at(rn == 1, F.col("published_at"))
    first_ts = F.min("snapshot_ts")
    to_first = X.hours_between(first_ts, first_pub)
    # Decay: least squares of ln(views + 1) on hours over the last 48 hours.
    in_tail = F.col("snapshot_ts") >= F.col("_last_ts") - F.expr(f"INTERVAL {DECAY_WINDOW_HOURS} HOURS")
    x = F.when(in_tail, X.hours_between(F.col("snapshot_ts"), F.col("_last_ts")))
    y = F.when(in_tail, F.log1p(views.cast("double")))
    tail_ok = (F.count(F.when(in_tail, 1)) >= 2) & F.bool_and(
        F.when(in_tail, F.coalesce(views > 0, F.lit(False))).otherwise(F.lit(True)))
    slope = F.when(tail_ok, F.regr_slope(y, x))
    # Half-life of velocity after the first peak interval.
    peak_rn = F.col("_peak_rn")
    below = F.min(F.when((rn > peak_rn) & (F.col("_vph") <= F.col("_peak") * 0.5), rn))
    step = F.coalesce(F.median(F.when(F.col("_dh") > 0, F.col("_dh"))), F.lit(12.0))
    peak_start = _at(rn == peak_rn, F.col("_prev_ts"))
    never = X.hours_between(F.max("snapshot_ts"), peak_start)
    half_ok = (F.max(n) >= 3) & F.max(F.col("_peak")).isNotNull() & (F.max(F.col("_peak")) > 0)
    half = F.when(half_ok, F.coalesce((below - F.max(peak_rn)) * step, never))
    # Days on chart: UTC dates; rows are in time order, so count date changes.
    days = F.count(F.when(F.col("_prev_day").isNull() | (X.utc_day("snapshot_ts") != F.col("_prev_day")), 1))
    # Retention on the run grid.
    presence = F.count(F.lit(1)) / (F.max("idx") - F.min("idx") + 1)
    volatility = F.coalesce(F.stddev_samp("trending_rank"), F.lit(0.0))
    returned = F.count(F.when(F.col("idx") - F.col("_prev_idx") > 1, 1))
    # Engagement: ratios skip rows with zero views.
    lv = F.try_divide(F.col("like_count").cast("double"), F.when(views != 0, views.cast("double")))
    cv = F.try_divide(F.col("comment_count").cast("double"), F.when(views != 0, views.cast("double")))
    last_likes = _at(rn == n, F.col("like_count").cast("double"))
    last_comments = _at(rn == n, F.col("comment_count").cast("double"))
    growth = _at(rn == n, lv) - _at(rn == 1, lv)
    return [
        peak.alias("peak_views_per_hour"),
        mean.alias("mean_views_per_hour"),
        to_first.alias("hours_to_first_trend"),
        slope.alias("decay_log_slope_48h"),
        half.cast("double").alias("half_life_hours"),
        days.alias("days_observed_on_chart"),
        presence.alias("chart_presence_ratio"),
        volatility.alias("rank_volatility"),
        returned.alias("returned_count"),
        F.avg(lv).alias("mean_like_view_ratio"),
        F.avg(cv).alias("mean_comment_view_ratio"),
        F.when(last_likes != 0, last_comments / last_likes).alias("comment_like_ratio"),
        F.when(F.max(n) >= 2, growth).alias("engagement_growth"),
    ]


def first_value_aggregates(columns: list[str]) -> list[Column]:
    """Earliest non-NULL value of each column, by the row number ``_rn``."""
    return [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_rn"))).alias(f"_first_{c}")
            for c in columns]


def content_columns() -> list[Column]:
    """The 13 content features from the ``_first_*`` columns."""
    def f(c: str) -> Column:
        return F.col(f"_first_{c}")

    dur = X.duration_seconds(f("duration_iso"))
    return [
        dur.alias("duration_seconds"),
        X.is_short(dur).alias("is_short"),
        X.text_length(f("title")).alias("title_length"),
        X.title_caps_ratio(f("title")).alias("title_caps_ratio"),
        X.has_emoji(f("title")).alias("title_has_emoji"),
        X.has_question(f("title")).alias("title_has_question"),
        X.tag_count(f("tags")).alias("tag_count"),
        X.mean_tag_length(f("tags")).alias("mean_tag_length"),
        f("description_length").cast("int").alias("description_length"),
        f("category_id").cast("string").alias("category_id"),
        f("channel_subscriber_count").cast("bigint").alias("channel_subs"),
        X.channel_size_bucket(f("channel_subscriber_count")).alias("channel_size_bucket"),
        X.resolve_language(f("default_audio_language"), f("default_language")).alias("language"),
    ]


CONTENT_SOURCES = [
    "duration_iso", "title", "tags", "description_length", "category_id",
    "channel_subscriber_count", "default_audio_language", "default_language",
]


def build_features(
    snaps: DataFrame,
    min_obs: int = 2,
    dedupe: bool = False,
    order_col: str = "ingest_seq",
    grid_broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    grid: DataFrame | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """One row per video seen at least ``min_obs`` times, with the 26 features.

    Rows without a video id or time are ignored; repeated rows count unless
    ``dedupe`` is set. A video's rows are ordered by time, then ``order_col``.
    ``grid`` overrides the run grid (default: built from the kept rows);
    ``only`` restricts the output to the ``video_id`` values it holds, while
    the grid still comes from all rows.
    """
    rows = keyed(snaps)
    if dedupe:
        rows = dedupe_snapshots(rows)
    rows = rows.select(
        "video_id", "snapshot_ts", "trending_rank", "view_count", "like_count",
        "comment_count", "published_at", order_col, *[c for c in CONTENT_SOURCES])
    counted = rows.withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy("video_id")))
    kept = counted.where(F.col("_cnt") >= min_obs).drop("_cnt")
    if grid is None:
        grid = snapshot_grid(kept)
    if _grid_fits_broadcast(rows, grid_broadcast_max_rows):
        grid = F.broadcast(grid)
    if only is not None:
        kept = kept.join(only.select("video_id"), "video_id", "left_semi")
    per_row = lifecycle_rows(kept, grid, order_col)
    agg = per_row.groupBy("video_id").agg(
        *lifecycle_aggregates(), *first_value_aggregates(CONTENT_SOURCES))
    out = agg.select("video_id", *[F.col(c) for c in
                                   ["peak_views_per_hour", "mean_views_per_hour", "hours_to_first_trend",
                                    "decay_log_slope_48h", "half_life_hours", "days_observed_on_chart",
                                    "chart_presence_ratio", "rank_volatility", "returned_count",
                                    "mean_like_view_ratio", "mean_comment_view_ratio",
                                    "comment_like_ratio", "engagement_growth"]],
                     *content_columns())
    return out.select("video_id", *[F.col(c).cast(FEATURE_TYPES[c]).alias(c) for c in FEATURE_COLUMNS])
