-- The ten snapshot columns with the most NULLs, ties by column name.
WITH c AS (
  SELECT count(*) - count(snapshot_ts) AS snapshot_ts, count(*) - count(snapshot_ts_ist) AS snapshot_ts_ist,
         count(*) - count(trending_rank) AS trending_rank, count(*) - count(video_id) AS video_id,
         count(*) - count(title) AS title, count(*) - count(channel_id) AS channel_id,
         count(*) - count(channel_title) AS channel_title,
         count(*) - count(channel_subscriber_count) AS channel_subscriber_count,
         count(*) - count(category_id) AS category_id, count(*) - count(published_at) AS published_at,
         count(*) - count(duration_iso) AS duration_iso, count(*) - count(view_count) AS view_count,
         count(*) - count(like_count) AS like_count, count(*) - count(comment_count) AS comment_count,
         count(*) - count(tags) AS tags, count(*) - count(description_length) AS description_length,
         count(*) - count(default_audio_language) AS default_audio_language,
         count(*) - count(default_language) AS default_language,
         count(*) - count(made_for_kids) AS made_for_kids, count(*) - count(definition) AS definition,
         count(*) - count(caption) AS caption, count(*) - count(licensed_content) AS licensed_content,
         count(*) - count(thumbnail_url) AS thumbnail_url
  FROM chart_snapshots
)
SELECT column_name, missing::BIGINT AS missing
FROM (UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE missing)
ORDER BY missing DESC, column_name
LIMIT 10
