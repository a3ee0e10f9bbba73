-- Each channel's record on the chart. The view named_videos holds (video_id, archetype).
WITH k AS (SELECT * FROM chart_snapshots WHERE video_id IS NOT NULL AND snapshot_ts IS NOT NULL),
videos AS (SELECT video_id, first(channel_id ORDER BY snapshot_ts, ingest_seq) FILTER (WHERE channel_id IS NOT NULL) AS channel_id,
                  min(trending_rank) AS best_rank, count(DISTINCT snapshot_ts::DATE) AS days FROM k GROUP BY video_id),
titles AS (SELECT channel_id, last(channel_title ORDER BY snapshot_ts, ingest_seq) FILTER (WHERE channel_title IS NOT NULL) AS channel_title
           FROM k GROUP BY channel_id),
tops AS (SELECT channel_id, archetype, count(*) AS n FROM videos JOIN named_videos USING (video_id) GROUP BY channel_id, archetype
         QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY n DESC, archetype) = 1)
SELECT v.channel_id, any_value(t.channel_title) AS channel_title, count(*) AS videos, min(best_rank) AS best_rank,
       median(days) AS median_days, count(a.archetype) AS named, any_value(p.archetype) AS top_archetype,
       any_value(p.n) / nullif(count(a.archetype), 0) AS top_share
FROM videos v JOIN titles t USING (channel_id) LEFT JOIN named_videos a USING (video_id) LEFT JOIN tops p ON p.channel_id = v.channel_id
GROUP BY v.channel_id
