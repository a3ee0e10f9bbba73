"""Ingest jobs against Python's own CSV and JSON readers, row by row."""

from __future__ import annotations

import csv
import io
import json
import os
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from trendspan.plans import ingest
from trendspan.schema import SNAPSHOT_COLUMNS

INSTANTS = ("snapshot_ts", "published_at")


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def folder(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def raw_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def counted(df) -> Counter:
    """Rows with their number of repeats; instants as seconds."""
    columns = [f"unix_micros({c}) / 1e6 AS {c}" if c in INSTANTS else c for c in df.columns]
    return Counter(tuple(r) for r in df.selectExpr(*columns).collect())


def counted_dicts(rows: list[dict], columns: list[str]) -> Counter:
    return Counter(tuple(r.get(c).timestamp() if c in INSTANTS and r.get(c) else r.get(c) for c in columns) for r in rows)


def instant(text: str | None) -> datetime | None:
    try:
        found = datetime.fromisoformat(text.strip())
    except (ValueError, AttributeError):
        return None
    return found if found.tzinfo else found.replace(tzinfo=UTC)


def india_text(at: datetime | None) -> str | None:
    return at and (at + timedelta(hours=5.5)).strftime("%Y-%m-%dT%H:%M:%S+05:30")


def archive_number(text: str | None) -> int:
    try:
        return int(float(text))
    except (ValueError, TypeError, OverflowError):
        return 0


def day_before_month(text: str | None) -> datetime | None:
    try:
        year, day, month = map(int, text.split("."))
        return datetime(2000 + year, month, day, 16, 30, tzinfo=UTC)
    except (ValueError, AttributeError):
        return None


def archive_rows(folder: str) -> dict[str, list[dict]]:
    """Snapshot rows of each layout, undated ones included."""
    found = {"A": [], "B": []}
    for file in raw_rows(folder, "archive_files"):
        try:
            text = file["body"].decode("utf-8")
        except UnicodeDecodeError:
            text = file["body"].decode("latin-1")
        reader = csv.DictReader(io.StringIO(text, newline=""))
        header = set(reader.fieldnames or [])
        late = {"view_count", "channelId", "publishedAt"} <= header
        if not late and not {"views", "channel_title", "publish_time"} <= header:
            continue
        groups = defaultdict(list)
        for record in reader:
            r = {k: v or None for k, v in record.items() if k}
            if late:
                at = instant(r["trending_date"])
                own = {"snapshot_ts": at and at.replace(microsecond=0), "channel_id": r["channelId"],
                       "channel_title": r["channelTitle"], "category_id": r["categoryId"],
                       "published_at": instant(r["publishedAt"]), "view_count": archive_number(r["view_count"]), "tags": r["tags"]}
            else:
                own = {"snapshot_ts": day_before_month(r["trending_date"]), "channel_title": r["channel_title"],
                       "category_id": r["category_id"], "published_at": instant(r["publish_time"]),
                       "view_count": archive_number(r["views"]), "tags": "" if r["tags"] == '["none"]' else r["tags"]}
            row = own | {"video_id": r["video_id"], "title": r["title"], "like_count": archive_number(r["likes"]),
                         "comment_count": archive_number(r["comment_count"]), "tags": own["tags"] and own["tags"].strip('"'),
                         "description_length": len(r["description"] or ""), "thumbnail_url": r["thumbnail_link"],
                         "snapshot_ts_ist": india_text(own["snapshot_ts"]), "file_id": file["file_id"]}
            groups[row["snapshot_ts"]].append(row)
        for group in groups.values():
            for rank, row in enumerate(sorted(group, key=lambda r: -r["view_count"]), 1):
                found["B" if late else "A"].append(row | {"trending_rank": rank})
    return found


def integer(text: object) -> int | None:
    try:
        return int(text)
    except (ValueError, TypeError):
        return None


def body(text: str | None) -> dict:
    try:
        found = json.loads(text)
    except (ValueError, TypeError):
        return {}
    return found if isinstance(found, dict) else {}


def channel_counts(run: dict) -> dict[str, int]:
    counts = {}
    for entry in body(run["channels_json"]).get("items") or []:
        number = integer((entry.get("statistics") or {}).get("subscriberCount"))
        counts[entry["id"]] = -1 if number is None else number
    return counts


def chart_rows(folder: str) -> list[dict]:
    found = []
    for run in raw_rows(folder, "chart_payloads"):
        chart = body(run["chart_json"])
        for place, item in enumerate([] if "error" in chart else chart.get("items") or [], 1):
            about, counts, content = (item.get(k) or {} for k in ("snippet", "statistics", "contentDetails"))
            pictures = about.get("thumbnails") or {}
            size = next((s for s in ("maxres", "standard", "high", "medium", "default") if s in pictures), None)
            found.append({
                "snapshot_ts": run["snapshot_ts"], "snapshot_ts_ist": india_text(run["snapshot_ts"]), "trending_rank": place,
                "video_id": item.get("id"), "title": about.get("title"), "channel_id": about.get("channelId"),
                "channel_title": about.get("channelTitle"), "category_id": about.get("categoryId"),
                "published_at": instant(about.get("publishedAt")), "duration_iso": content.get("duration"),
                "view_count": integer(counts.get("viewCount")), "like_count": integer(counts.get("likeCount")),
                "comment_count": integer(counts.get("commentCount")), "tags": "|".join(about.get("tags") or []),
                "description_length": len(about.get("description") or ""),
                "default_audio_language": about.get("defaultAudioLanguage"), "default_language": about.get("defaultLanguage"),
                "made_for_kids": (item.get("status") or {}).get("madeForKids"), "definition": content.get("definition"),
                "caption": {"true": True, "false": False}.get(content.get("caption")),
                "licensed_content": content.get("licensedContent"), "thumbnail_url": size and pictures[size]["url"],
                "run_id": run["run_id"]})
    return found


def assert_rows(df, want: list[dict]) -> None:
    got, want = counted(df), counted_dicts(want, df.columns)
    assert got == want, (len(got), len(want), list((got - want))[:2], list((want - got))[:2])


def test_archive_layouts_match_csv_reader(spark, folder):
    want = archive_rows(folder)
    assert_rows(ingest.normalize_layout_a(spark, folder), want["A"])
    assert_rows(ingest.normalize_layout_b(spark, folder), want["B"])
    assert_rows(ingest.archive_ingest(spark, folder), [r for rows in want.values() for r in rows if r["snapshot_ts"]])


def test_payloads_match_json_reader(spark, folder):
    assert_rows(ingest.flatten_chart_payloads(spark, folder), chart_rows(folder))
    assert_rows(ingest.flatten_channel_payloads(spark, folder), [
        {"run_id": run["run_id"], "snapshot_ts": run["snapshot_ts"], "channel_id": channel, "subscribers": n}
        for run in raw_rows(folder, "chart_payloads") for channel, n in channel_counts(run).items()])


def test_merge_keeps_the_first_row_of_each_key(spark, folder):
    merged = ingest.snapshot_merge(spark, folder)
    assert merged.columns == SNAPSHOT_COLUMNS
    archived = {(r["video_id"], r["snapshot_ts"]) for rows in archive_rows(folder).values() for r in rows}
    live = {(r["video_id"], r["snapshot_ts"]) for r in chart_rows(folder)}
    keys = counted(merged.select("video_id", "snapshot_ts"))
    assert set(keys) == {(v, t.timestamp()) for v, t in archived | live if v and t}
    assert max(keys.values()) == 1
