-- Keyed rows of videos with at least two keyed rows, repeats counting.
WITH k AS (SELECT * FROM chart_snapshots WHERE video_id IS NOT NULL AND snapshot_ts IS NOT NULL)
SELECT * FROM k QUALIFY count(*) OVER (PARTITION BY video_id) >= 2
