-- Per video with at least two keyed rows: its earliest non-NULL tags split on '|', empty pieces removed.
WITH k AS (SELECT * FROM chart_snapshots WHERE video_id IS NOT NULL AND snapshot_ts IS NOT NULL),
per AS (SELECT video_id, count(*) AS n,
               first(tags ORDER BY snapshot_ts, ingest_seq) FILTER (WHERE tags IS NOT NULL) AS t
        FROM k GROUP BY video_id)
SELECT video_id, coalesce(list_filter(string_split(t, '|'), lambda x: x <> ''), []::VARCHAR[]) AS items
FROM per WHERE n >= 2
