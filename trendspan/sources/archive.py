"""Archived chart CSV files landed as whole bodies (one row per file).

A landed file is decoded as UTF-8 when every byte sequence is valid UTF-8,
else as Latin-1. Its records are split with a quote-aware pattern, so a quoted
field may hold commas, doubled quotes and newlines. The header decides the
layout:

* layout **B** holds ``view_count``, ``channelId`` and ``publishedAt``;
* layout **A** holds ``views``, ``channel_title`` and ``publish_time``;
* anything else is ``unknown`` and yields no rows.

Both layouts normalise to the 23-column snapshot layout. Parsing runs inside
the task that reads the file row, with native regular expressions; records
are exploded into rows so later stages parallelise over records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspan.functions import columns as X
from trendspan.schema import SNAPSHOT_FIELDS, conform

# A CSV field: a quoted section (doubled quotes allowed) plus any trailing
# text, or plain text without commas or newlines. Possessive quantifiers keep
# the Java regex engine from backtracking or recursing deeply on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_RECORD = rf'(?:{_QUOTED}[^,\n]*+|[^,\n]*+)(?:,(?:{_QUOTED}[^,\n]*+|[^,\n]*+))*+'
_FIELD = rf',({_QUOTED}[^,]*+|[^,]*+)'
_UNQUOTE = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'

LAYOUT_B_MARKERS = ("view_count", "channelId", "publishedAt")
LAYOUT_A_MARKERS = ("views", "channel_title", "publish_time")


def decoded(files: DataFrame) -> DataFrame:
    """Add ``encoding`` (``UTF-8`` or ``ISO-8859-1``) and the decoded ``text``.

    The choice is made for the whole file, never per line.
    """
    valid = F.is_valid_utf8(F.col("body").cast("string"))
    encoding = F.when(valid, F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1"))
    text = F.when(valid, F.decode("body", "UTF-8")).otherwise(F.decode("body", "ISO-8859-1"))
    return files.withColumn("encoding", encoding).withColumn("text", text)


def physical_lines(text: Column) -> Column:
    """Newline-terminated lines plus a final unterminated non-empty line."""
    newlines = F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit("")))
    tail = F.when((F.char_length(text) > 0) & ~text.endswith("\n"), 1).otherwise(0)
    return (newlines + tail).cast("bigint")


def file_encodings(files: DataFrame) -> DataFrame:
    """``file_id, file_name, encoding, lines`` per landed file."""
    d = decoded(files)
    return d.select("file_id", "file_name", "encoding", physical_lines(F.col("text")).alias("lines"))


def split_fields(record: Column) -> Column:
    """Raw fields of one CSV record (quotes still on quoted fields)."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Field value: quoted fields lose their quotes and undouble inner quotes;
    an empty unquoted field is NULL."""
    inner = F.regexp_extract(field, _UNQUOTE, 1)
    rest = F.regexp_extract(field, _UNQUOTE, 2)
    quoted = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)
    return (F.when(field.startswith('"') & field.rlike(_UNQUOTE), quoted)
            .when(field == "", F.lit(None).cast("string"))
            .otherwise(field))


def records(files: DataFrame) -> DataFrame:
    """One row per CSV record of each file: ``file_id, pos, header, fields``.

    ``pos`` counts data records from 1 in file order; blank lines are skipped.
    ``header`` holds the file's column names.
    """
    d = decoded(files)
    raw = F.regexp_extract_all(F.col("text"), F.lit(_RECORD), 0)
    cleaned = F.filter(F.transform(raw, lambda r: F.regexp_replace(r, "\r$", "")), lambda r: r != "")
    with_recs = d.select("file_id", "file_name", "encoding", cleaned.alias("_recs"))
    header = F.transform(split_fields(F.element_at(F.col("_recs"), 1)), unquote)
    with_header = with_recs.select(
        "file_id", "file_name", "encoding",
        F.when(F.size("_recs") > 0, header).alias("header"),
        F.when(F.size("_recs") > 1, F.slice("_recs", 2, F.size("_recs") - 1))
        .otherwise(F.array().cast("array<string>")).alias("_data"))
    exploded = with_header.select(
        "file_id", "file_name", "encoding", "header",
        F.posexplode("_data").alias("_p", "_record"))
    return exploded.select(
        "file_id", "file_name", "encoding", "header",
        (F.col("_p") + 1).cast("bigint").alias("pos"),
        F.transform(split_fields(F.col("_record")), unquote).alias("fields"))


def layout_of(header: Column) -> Column:
    """``B``, ``A`` or ``unknown`` from a header array; names compare exactly."""
    def holds(names: tuple[str, ...]) -> Column:
        cond = F.lit(True)
        for n in names:
            cond = cond & F.coalesce(F.array_contains(header, F.lit(n)), F.lit(False))
        return cond
    return F.when(holds(LAYOUT_B_MARKERS), "B").when(holds(LAYOUT_A_MARKERS), "A").otherwise("unknown")


def file_layouts(files: DataFrame) -> DataFrame:
    """``file_id, layout, records`` per landed file."""
    d = decoded(files)
    raw = F.regexp_extract_all(F.col("text"), F.lit(_RECORD), 0)
    cleaned = F.filter(F.transform(raw, lambda r: F.regexp_replace(r, "\r$", "")), lambda r: r != "")
    header = F.transform(split_fields(F.element_at(cleaned, 1)), unquote)
    return d.select(
        "file_id",
        F.when(F.size(cleaned) > 0, layout_of(header)).otherwise(F.lit("unknown")).alias("layout"),
        F.greatest(F.size(cleaned) - 1, F.lit(0)).cast("bigint").alias("records"),
    )


def field(name: str) -> Column:
    """The value of column ``name`` in a record, by the file's header (NULL if absent)."""
    idx = F.array_position(F.col("header"), F.lit(name))
    return F.when(idx > 0, F.try_element_at(F.col("fields"), idx.cast("int")))


def _rank(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("file_id", "snapshot_ts").orderBy(
        F.col("view_count").desc(), F.col("pos").asc())
    return rows.withColumn("trending_rank", F.row_number().over(w).cast("int"))


def normalize_layout_a(recs: DataFrame) -> DataFrame:
    """Layout-A records to snapshot rows (undated ones included, ``snapshot_ts`` NULL)."""
    ts = X.archive_day_month_date(field("trending_date"))
    tags = X.strip_outer_quotes(X.blank_none_tags(field("tags")))
    rows = recs.select(
        "file_id", "pos",
        ts.alias("snapshot_ts"),
        field("video_id").alias("video_id"),
        field("title").alias("title"),
        field("channel_title").alias("channel_title"),
        field("category_id").alias("category_id"),
        X.parse_instant(field("publish_time")).alias("published_at"),
        X.archive_count(field("views")).alias("view_count"),
        X.archive_count(field("likes")).alias("like_count"),
        X.archive_count(field("comment_count")).alias("comment_count"),
        tags.alias("tags"),
        X.text_length(field("description")).alias("description_length"),
        field("thumbnail_link").alias("thumbnail_url"),
    ).withColumn("snapshot_ts_ist", X.ist_text("snapshot_ts"))
    return _rank(rows)


def normalize_layout_b(recs: DataFrame) -> DataFrame:
    """Layout-B records to snapshot rows; ISO trending dates cut to whole seconds."""
    ts = F.date_trunc("second", X.parse_instant(field("trending_date")))
    rows = recs.select(
        "file_id", "pos",
        ts.alias("snapshot_ts"),
        field("video_id").alias("video_id"),
        field("title").alias("title"),
        field("channelId").alias("channel_id"),
        field("channelTitle").alias("channel_title"),
        field("categoryId").alias("category_id"),
        X.parse_instant(field("publishedAt")).alias("published_at"),
        X.archive_count(field("view_count")).alias("view_count"),
        X.archive_count(field("likes")).alias("like_count"),
        X.archive_count(field("comment_count")).alias("comment_count"),
        X.strip_outer_quotes(field("tags")).alias("tags"),
        X.text_length(field("description")).alias("description_length"),
        field("thumbnail_link").alias("thumbnail_url"),
    ).withColumn("snapshot_ts_ist", X.ist_text("snapshot_ts"))
    return _rank(rows)


OUTPUT_FIELDS = SNAPSHOT_FIELDS


def normalized(files: DataFrame, layout: str | None = None) -> DataFrame:
    """Snapshot rows of every file of a known layout (or only ``layout``).

    Columns: the 23 snapshot columns, then ``file_id`` and the record position
    ``_pos`` (used to break ties when merging).
    """
    recs = records(files).withColumn("layout", layout_of(F.col("header")))
    parts = []
    if layout in (None, "A"):
        parts.append(normalize_layout_a(recs.where(F.col("layout") == "A")))
    if layout in (None, "B"):
        parts.append(normalize_layout_b(recs.where(F.col("layout") == "B")))
    from pyspark.sql import types as T
    fields = OUTPUT_FIELDS + [("file_id", T.LongType()), ("pos", T.LongType())]
    out = [conform(p, fields) for p in parts]
    union = out[0]
    for p in out[1:]:
        union = union.unionByName(p)
    return union.withColumnRenamed("pos", "_pos")
