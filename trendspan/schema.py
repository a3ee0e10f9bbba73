"""Column lists and types of the snapshot and feature tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The 23 snapshot columns in their fixed order, with their Spark types.
SNAPSHOT_FIELDS: list[tuple[str, T.DataType]] = [
    ("snapshot_ts", T.TimestampType()),
    ("snapshot_ts_ist", T.StringType()),
    ("trending_rank", T.IntegerType()),
    ("video_id", T.StringType()),
    ("title", T.StringType()),
    ("channel_id", T.StringType()),
    ("channel_title", T.StringType()),
    ("channel_subscriber_count", T.LongType()),
    ("category_id", T.StringType()),
    ("published_at", T.TimestampType()),
    ("duration_iso", T.StringType()),
    ("view_count", T.LongType()),
    ("like_count", T.LongType()),
    ("comment_count", T.LongType()),
    ("tags", T.StringType()),
    ("description_length", T.IntegerType()),
    ("default_audio_language", T.StringType()),
    ("default_language", T.StringType()),
    ("made_for_kids", T.BooleanType()),
    ("definition", T.StringType()),
    ("caption", T.BooleanType()),
    ("licensed_content", T.BooleanType()),
    ("thumbnail_url", T.StringType()),
]
SNAPSHOT_COLUMNS = [name for name, _ in SNAPSHOT_FIELDS]
SNAPSHOT_TYPES = dict(SNAPSHOT_FIELDS)

#: The snapshot schema of the master table, with the arrival order appended.
MASTER_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in SNAPSHOT_FIELDS]
    + [T.StructField("ingest_seq", T.LongType(), True)]
)
MASTER_COLUMNS = SNAPSHOT_COLUMNS + ["ingest_seq"]

#: Descriptive columns whose first observed value describes a video.
DESCRIPTIVE_COLUMNS = [
    "title", "channel_id", "channel_title", "channel_subscriber_count",
    "category_id", "published_at", "duration_iso", "tags",
    "description_length", "default_audio_language", "default_language",
]

#: Lifecycle features (13), in output order.
LIFECYCLE_FEATURES = [
    "peak_views_per_hour", "mean_views_per_hour", "hours_to_first_trend",
    "decay_log_slope_48h", "half_life_hours", "days_observed_on_chart",
    "chart_presence_ratio", "rank_volatility", "returned_count",
    "mean_like_view_ratio", "mean_comment_view_ratio", "comment_like_ratio",
    "engagement_growth",
]
#: Content features (13), in output order.
CONTENT_FEATURES = [
    "duration_seconds", "is_short", "title_length", "title_caps_ratio",
    "title_has_emoji", "title_has_question", "tag_count", "mean_tag_length",
    "description_length", "category_id", "channel_subs",
    "channel_size_bucket", "language",
]
FEATURE_COLUMNS = LIFECYCLE_FEATURES + CONTENT_FEATURES

FEATURE_TYPES: dict[str, T.DataType] = {c: T.DoubleType() for c in FEATURE_COLUMNS}
FEATURE_TYPES.update({
    "days_observed_on_chart": T.LongType(),
    "returned_count": T.LongType(),
    "duration_seconds": T.LongType(),
    "is_short": T.IntegerType(),
    "title_length": T.IntegerType(),
    "title_has_emoji": T.IntegerType(),
    "title_has_question": T.IntegerType(),
    "tag_count": T.IntegerType(),
    "description_length": T.IntegerType(),
    "category_id": T.StringType(),
    "channel_subs": T.LongType(),
    "channel_size_bucket": T.StringType(),
    "language": T.StringType(),
})

#: Model column groups: robust-scaled numerics (11).
ROBUST_FEATURES = [
    "peak_views_per_hour", "mean_views_per_hour", "hours_to_first_trend",
    "half_life_hours", "channel_subs", "duration_seconds", "title_length",
    "description_length", "tag_count", "mean_tag_length", "rank_volatility",
]
#: Model column groups: standard-scaled numerics (9).
STANDARD_FEATURES = [
    "decay_log_slope_48h", "days_observed_on_chart", "chart_presence_ratio",
    "returned_count", "mean_like_view_ratio", "mean_comment_view_ratio",
    "comment_like_ratio", "engagement_growth", "title_caps_ratio",
]
#: Model column groups: 0/1 flags (3).
BINARY_FEATURES = ["is_short", "title_has_emoji", "title_has_question"]
#: Model column groups: categoricals (3), one-hot encoded.
CATEGORICAL_FEATURES = ["category_id", "channel_size_bucket", "language"]
#: Columns passed through the signed logarithm before clipping.
SIGNED_LOG_FEATURES = [
    "peak_views_per_hour", "mean_views_per_hour", "channel_subs",
    "duration_seconds", "description_length",
]
#: Numeric features of the feature table (all but the three categoricals).
NUMERIC_FEATURES = [c for c in FEATURE_COLUMNS if c not in CATEGORICAL_FEATURES]


def conform(df: DataFrame, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    """Select ``fields`` in order: cast present columns, pad absent ones with NULL."""
    present = set(df.columns)
    cols: list[Column] = []
    for name, dtype in fields:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def align_snapshots(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The 23 snapshot columns in order (padded with NULL), then ``extra`` columns."""
    extra = extra or []
    fields = SNAPSHOT_FIELDS + [(c, df.schema[c].dataType) for c in extra]
    return conform(df, fields)
