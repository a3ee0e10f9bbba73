-- Videos with exactly one keyed row, with that row's time, rank, views and title.
WITH k AS (SELECT * FROM chart_snapshots WHERE video_id IS NOT NULL AND snapshot_ts IS NOT NULL),
once AS (SELECT video_id FROM k GROUP BY video_id HAVING count(*) = 1)
SELECT k.video_id, k.snapshot_ts, k.trending_rank, k.view_count, k.title FROM k JOIN once USING (video_id)
