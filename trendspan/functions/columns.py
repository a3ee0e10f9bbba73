"""Column expressions shared by the ingest and feature jobs.

Every function here returns a native Spark ``Column``: no Python runs per row,
so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Offset of India Standard Time, used for the ``snapshot_ts_ist`` text form.
IST_OFFSET = "+05:30"

#: Emoji code-point ranges that flag a title as having an emoji.
EMOJI_RANGES = [
    ("1F600", "1F64F"), ("1F300", "1F5FF"), ("1F680", "1F6FF"),
    ("1F1E0", "1F1FF"), ("2700", "27BF"), ("1F900", "1F9FF"),
]
EMOJI_PATTERN = "[" + "".join(f"\\x{{{a}}}-\\x{{{b}}}" for a, b in EMOJI_RANGES) + "]"

#: Subscriber-count buckets: (upper bound exclusive, name); beyond the last is ``mega``.
CHANNEL_BUCKETS = [
    (10_000, "nano"), (100_000, "micro"), (1_000_000, "mid"), (10_000_000, "large"),
]

MICROS_PER_HOUR = 3_600_000_000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ist_text(ts: str | Column) -> Column:
    """ISO text of an instant at +05:30, whole seconds: ``2025-06-01T10:00:00+05:30``.

    Needs a UTC session time zone (see ``trendspan.session.use_utc``).
    """
    local = F.from_utc_timestamp(col(ts), IST_OFFSET)
    return F.when(col(ts).isNotNull(), F.concat(
        F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), F.lit(IST_OFFSET)))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Elapsed hours between two instants, as a double."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(MICROS_PER_HOUR)


def utc_day(ts: str | Column) -> Column:
    """Days since the epoch of the instant's UTC date, independent of the session zone."""
    return F.floor(F.unix_seconds(col(ts)) / F.lit(86400))


def parse_instant(text: str | Column) -> Column:
    """ISO-8601 text with any offset to an instant; invalid text gives NULL."""
    return F.try_to_timestamp(F.trim(col(text)))


def archive_day_month_date(text: str | Column) -> Column:
    """``yy.dd.mm`` (day before month) to 22:00 at +05:30 of that day in 20yy.

    That is 16:30 UTC. Anything but three integer parts, or an impossible
    date, gives NULL.
    """
    parts = F.split(F.trim(col(text)), r"\.")
    yy = F.try_element_at(parts, F.lit(1)).try_cast("int")
    dd = F.try_element_at(parts, F.lit(2)).try_cast("int")
    mm = F.try_element_at(parts, F.lit(3)).try_cast("int")
    ts = F.try_make_timestamp(
        yy + F.lit(2000), mm, dd, F.lit(22), F.lit(0), F.lit(0), F.lit(IST_OFFSET))
    return F.when(F.size(parts) == 3, ts)


def archive_count(text: str | Column) -> Column:
    """Archive counts: numeric parse with the fraction truncated; invalid or blank is 0."""
    as_double = F.trim(col(text)).try_cast("double")
    return F.coalesce(as_double.try_cast("bigint"), F.lit(0).cast("bigint"))


def live_count(text: str | Column) -> Column:
    """API counts: integer text to a long; anything else is NULL."""
    return F.trim(col(text)).try_cast("bigint")


def strip_outer_quotes(text: str | Column) -> Column:
    """Remove double quotes at both ends of the whole string; inner quotes stay."""
    return F.regexp_replace(col(text), r'^"+|"+$', "")


def blank_none_tags(text: str | Column) -> Column:
    """The archive placeholder ``["none"]`` (exactly) becomes empty text."""
    return F.when(col(text) == F.lit('["none"]'), F.lit("")).otherwise(col(text))


def text_length(text: str | Column) -> Column:
    """Characters (code points) of a text, 0 when missing."""
    return F.coalesce(F.char_length(col(text)), F.lit(0)).cast("int")


def duration_seconds(iso: str | Column) -> Column:
    """Seconds of an ISO duration that starts ``PT``: 3600 H + 60 M + S.

    ``PT`` alone is 0; durations with a day part (``P1DT2H``) and NULL give NULL.
    """
    c = col(iso)
    pattern = r"^PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?"

    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(c, pattern, i).try_cast("bigint"), F.lit(0))

    total = part(1) * 3600 + part(2) * 60 + part(3)
    return F.when(c.startswith("PT"), total).cast("bigint")


def is_short(seconds: str | Column) -> Column:
    """1 when the duration is at most 60 seconds, else 0 (also 0 when missing)."""
    return F.when(col(seconds) <= 60, 1).otherwise(0).cast("int")


def title_caps_ratio(title: str | Column) -> Column:
    """Upper-case letters over letters; 0 without letters. A NULL title is empty."""
    t = F.coalesce(col(title), F.lit(""))
    letters = F.regexp_count(t, F.lit(r"\p{L}"))
    upper = F.regexp_count(t, F.lit(r"\p{Lu}"))
    return F.when(letters > 0, upper / letters).otherwise(F.lit(0.0))


def has_emoji(title: str | Column) -> Column:
    """1 when the title holds a code point of ``EMOJI_RANGES``."""
    return F.when(F.coalesce(col(title), F.lit("")).rlike(EMOJI_PATTERN), 1).otherwise(0).cast("int")


def has_question(title: str | Column) -> Column:
    """1 when the title holds a question mark."""
    return F.when(F.coalesce(col(title), F.lit("")).contains("?"), 1).otherwise(0).cast("int")


def tag_count(tags: str | Column) -> Column:
    """Pieces of the pipe split, empty and repeated pieces included; 0 for empty text."""
    t = F.coalesce(col(tags), F.lit(""))
    return F.when(t == "", 0).otherwise(F.size(F.split(t, r"\|"))).cast("int")


def mean_tag_length(tags: str | Column) -> Column:
    """Mean character length of the pipe-split pieces; 0 for empty text."""
    t = F.coalesce(col(tags), F.lit(""))
    pieces = F.split(t, r"\|")
    total = F.aggregate(pieces, F.lit(0).cast("bigint"), lambda acc, p: acc + F.char_length(p))
    return F.when(t == "", F.lit(0.0)).otherwise(total / F.size(pieces))


def channel_size_bucket(subs: str | Column) -> Column:
    """Bucket a subscriber count; missing or negative (hidden) is ``unknown``."""
    c = col(subs)
    expr = F.when(c.isNull() | (c < 0), F.lit("unknown"))
    for bound, name in CHANNEL_BUCKETS:
        expr = expr.when(c < bound, F.lit(name))
    return expr.otherwise(F.lit("mega"))


def resolve_language(audio: str | Column, default: str | Column) -> Column:
    """Audio language, else default language, else ``unknown``."""
    return F.coalesce(col(audio), col(default), F.lit("unknown"))


def split_tags(tags: str | Column) -> Column:
    """Pipe-split tag list with empty pieces removed; order and repeats kept."""
    return F.array_remove(F.split(F.coalesce(col(tags), F.lit("")), r"\|"), "")


def signed_log(x: str | Column) -> Column:
    """sign(x) * ln(1 + |x|)."""
    return F.signum(col(x)) * F.log1p(F.abs(col(x)))


def clean_each_tag(tags: Column) -> Column:
    """Strip double quotes around every tag and drop placeholders; all else stays as it is."""
    pieces = F.transform(F.split(tags, r"\|", -1), lambda t: F.regexp_replace(t, r'\A"+|"+\z', ""))
    return F.array_join(F.filter(pieces, lambda t: ~F.lower(t).isin("[none]", '["none"]')), "|")
