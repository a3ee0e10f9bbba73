-- Per-video lifecycle and content features (min_obs = 2), written for DuckDB
-- over the table chart_snapshots. Used to test build_features.
WITH rows0 AS (
  SELECT * FROM chart_snapshots WHERE video_id IS NOT NULL AND snapshot_ts IS NOT NULL
),
kept AS (
  SELECT * FROM rows0 WHERE video_id IN (
    SELECT video_id FROM rows0 GROUP BY video_id HAVING count(*) >= 2)
),
grid AS (
  SELECT snapshot_ts, (row_number() OVER (ORDER BY snapshot_ts) - 1) AS idx
  FROM (SELECT DISTINCT snapshot_ts FROM kept)
),
r1 AS (
  SELECT k.*, g.idx,
    row_number() OVER w AS rn,
    count(*) OVER (PARTITION BY video_id) AS n,
    max(k.snapshot_ts) OVER (PARTITION BY video_id) AS last_ts,
    lag(k.snapshot_ts) OVER w AS prev_ts,
    lag(view_count) OVER w AS prev_v,
    lag(g.idx) OVER w AS prev_idx,
    lag(CAST(k.snapshot_ts AT TIME ZONE 'UTC' AS DATE)) OVER w AS prev_day
  FROM kept k JOIN grid g USING (snapshot_ts)
  WINDOW w AS (PARTITION BY video_id ORDER BY k.snapshot_ts, ingest_seq)
),
r2 AS (
  SELECT *,
    (epoch_us(snapshot_ts) - epoch_us(prev_ts)) / 3600000000.0 AS dh,
    CASE WHEN (epoch_us(snapshot_ts) - epoch_us(prev_ts)) > 0
         THEN (view_count - prev_v) / ((epoch_us(snapshot_ts) - epoch_us(prev_ts)) / 3600000000.0) END AS vph,
    snapshot_ts >= last_ts - INTERVAL 48 HOURS AS tail,
    CASE WHEN view_count <> 0 THEN like_count::DOUBLE / view_count END AS lv,
    CASE WHEN view_count <> 0 THEN comment_count::DOUBLE / view_count END AS cv
  FROM r1
),
r3 AS (
  SELECT *, max(vph) OVER (PARTITION BY video_id) AS peak FROM r2
),
r4 AS (
  SELECT *, min(CASE WHEN vph = peak THEN rn END) OVER (PARTITION BY video_id) AS peak_rn FROM r3
),
life AS (
  SELECT video_id,
    max(vph) AS peak_views_per_hour,
    avg(vph) AS mean_views_per_hour,
    (epoch_us(min(snapshot_ts)) - epoch_us(max(CASE WHEN rn = 1 THEN published_at END))) / 3600000000.0 AS hours_to_first_trend,
    CASE WHEN count(*) FILTER (WHERE tail) >= 2 AND bool_and(coalesce(view_count > 0, false)) FILTER (WHERE tail)
         THEN CASE WHEN isnan(regr_slope(ln(view_count + 1.0), (epoch_us(snapshot_ts) - epoch_us(last_ts)) / 3600000000.0) FILTER (WHERE tail)) THEN NULL
                   ELSE regr_slope(ln(view_count + 1.0), (epoch_us(snapshot_ts) - epoch_us(last_ts)) / 3600000000.0) FILTER (WHERE tail) END
    END AS decay_log_slope_48h,
    CASE WHEN max(n) >= 3 AND max(peak) > 0 THEN
      coalesce(
        (min(CASE WHEN rn > peak_rn AND vph <= peak * 0.5 THEN rn END) - max(peak_rn))
          * coalesce(median(dh) FILTER (WHERE dh > 0), 12.0),
        (epoch_us(max(snapshot_ts)) - epoch_us(max(CASE WHEN rn = peak_rn THEN prev_ts END))) / 3600000000.0)
    END AS half_life_hours,
    count(DISTINCT CAST(snapshot_ts AT TIME ZONE 'UTC' AS DATE)) AS days_observed_on_chart,
    count(*) / (max(idx) - min(idx) + 1.0) AS chart_presence_ratio,
    coalesce(stddev_samp(trending_rank), 0.0) AS rank_volatility,
    count(*) FILTER (WHERE idx - prev_idx > 1) AS returned_count,
    avg(lv) AS mean_like_view_ratio,
    avg(cv) AS mean_comment_view_ratio,
    CASE WHEN max(CASE WHEN rn = n THEN like_count END) <> 0
         THEN max(CASE WHEN rn = n THEN comment_count END)::DOUBLE / max(CASE WHEN rn = n THEN like_count END) END AS comment_like_ratio,
    max(CASE WHEN rn = n THEN lv END) - max(CASE WHEN rn = 1 THEN lv END) AS engagement_growth
  FROM r4 GROUP BY video_id
),
firsts AS (
  SELECT video_id,
    arg_min(title, rn) FILTER (WHERE title IS NOT NULL) AS title,
    arg_min(tags, rn) FILTER (WHERE tags IS NOT NULL) AS tags,
    arg_min(duration_iso, rn) FILTER (WHERE duration_iso IS NOT NULL) AS duration_iso,
    arg_min(description_length, rn) FILTER (WHERE description_length IS NOT NULL) AS description_length,
    arg_min(category_id, rn) FILTER (WHERE category_id IS NOT NULL) AS category_id,
    arg_min(channel_subscriber_count, rn) FILTER (WHERE channel_subscriber_count IS NOT NULL) AS subs,
    arg_min(default_audio_language, rn) FILTER (WHERE default_audio_language IS NOT NULL) AS audio,
    arg_min(default_language, rn) FILTER (WHERE default_language IS NOT NULL) AS deflang
  FROM r1 GROUP BY video_id
),
content AS (
  SELECT video_id,
    CASE WHEN starts_with(duration_iso, 'PT') THEN
      coalesce(TRY_CAST(nullif(regexp_extract(duration_iso, '^PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?', 1), '') AS BIGINT), 0) * 3600
      + coalesce(TRY_CAST(nullif(regexp_extract(duration_iso, '^PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?', 2), '') AS BIGINT), 0) * 60
      + coalesce(TRY_CAST(nullif(regexp_extract(duration_iso, '^PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?', 3), '') AS BIGINT), 0)
    END AS duration_seconds,
    length(coalesce(title, '')) AS title_length,
    CASE WHEN length(regexp_replace(coalesce(title, ''), '[^\p{L}]', '', 'g')) > 0
         THEN length(regexp_replace(coalesce(title, ''), '[^\p{Lu}]', '', 'g'))::DOUBLE
              / length(regexp_replace(coalesce(title, ''), '[^\p{L}]', '', 'g'))
         ELSE 0.0 END AS title_caps_ratio,
    CASE WHEN regexp_matches(coalesce(title, ''), '[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}\x{2700}-\x{27BF}\x{1F900}-\x{1F9FF}]') THEN 1 ELSE 0 END AS title_has_emoji,
    CASE WHEN contains(coalesce(title, ''), '?') THEN 1 ELSE 0 END AS title_has_question,
    CASE WHEN coalesce(tags, '') = '' THEN 0 ELSE len(string_split(tags, '|')) END AS tag_count,
    CASE WHEN coalesce(tags, '') = '' THEN 0.0
         ELSE list_avg(list_transform(string_split(tags, '|'), lambda t: length(t))) END AS mean_tag_length,
    description_length,
    category_id,
    subs AS channel_subs,
    CASE WHEN subs IS NULL OR subs < 0 THEN 'unknown' WHEN subs < 10000 THEN 'nano'
         WHEN subs < 100000 THEN 'micro' WHEN subs < 1000000 THEN 'mid'
         WHEN subs < 10000000 THEN 'large' ELSE 'mega' END AS channel_size_bucket,
    coalesce(audio, deflang, 'unknown') AS language
  FROM firsts
)
SELECT l.video_id, peak_views_per_hour, mean_views_per_hour, hours_to_first_trend,
  decay_log_slope_48h, half_life_hours, days_observed_on_chart, chart_presence_ratio,
  rank_volatility, returned_count, mean_like_view_ratio, mean_comment_view_ratio,
  comment_like_ratio, engagement_growth,
  duration_seconds, CASE WHEN duration_seconds <= 60 THEN 1 ELSE 0 END AS is_short,
  title_length, title_caps_ratio, title_has_emoji, title_has_question, tag_count,
  mean_tag_length, description_length, category_id, channel_subs, channel_size_bucket, language
FROM life l JOIN content c USING (video_id)
