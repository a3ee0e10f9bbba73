-- Per video, the earliest non-NULL value of each descriptive column.
SELECT video_id,
  first(title ORDER BY snapshot_ts, ingest_seq) FILTER (WHERE title IS NOT NULL) AS title,
  first(channel_id ORDER BY snapshot_ts, ingest_seq) FILTER (WHERE channel_id IS NOT NULL) AS channel_id,
  first(channel_title ORDER BY snapshot_ts, ingest_seq) FILTER (WHERE channel_title IS NOT NULL) AS channel_title,
  first(channel_subscriber_count ORDER BY snapshot_ts, ingest_seq)
    FILTER (WHERE channel_subscriber_count IS NOT NULL) AS channel_subscriber_count,
  first(category_id ORDER BY snapshot_ts, ingest_seq) FILTER (WHERE category_id IS NOT NULL) AS category_id,
  first(published_at ORDER BY snapshot_ts, ingest_seq) FILTER (WHERE published_at IS NOT NULL) AS published_at,
  first(duration_iso ORDER BY snapshot_ts, ingest_seq) FILTER (WHERE duration_iso IS NOT NULL) AS duration_iso,
  first(tags ORDER BY snapshot_ts, ingest_seq) FILTER (WHERE tags IS NOT NULL) AS tags,
  first(description_length ORDER BY snapshot_ts, ingest_seq)
    FILTER (WHERE description_length IS NOT NULL) AS description_length,
  first(default_audio_language ORDER BY snapshot_ts, ingest_seq)
    FILTER (WHERE default_audio_language IS NOT NULL) AS default_audio_language,
  first(default_language ORDER BY snapshot_ts, ingest_seq) FILTER (WHERE default_language IS NOT NULL) AS default_language
FROM chart_snapshots
WHERE video_id IS NOT NULL AND snapshot_ts IS NOT NULL
GROUP BY video_id
