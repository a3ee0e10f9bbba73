-- Distinct snapshot times of videos with at least two keyed rows, numbered from 0.
WITH k AS (SELECT * FROM chart_snapshots WHERE video_id IS NOT NULL AND snapshot_ts IS NOT NULL),
kept AS (SELECT * FROM k QUALIFY count(*) OVER (PARTITION BY video_id) >= 2),
t AS (SELECT DISTINCT snapshot_ts FROM kept)
SELECT snapshot_ts, (row_number() OVER (ORDER BY snapshot_ts) - 1)::INTEGER AS idx FROM t
