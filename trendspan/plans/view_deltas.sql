-- Hours, views and views per hour since each video's previous keyed row.
WITH k AS (SELECT * FROM chart_snapshots WHERE video_id IS NOT NULL AND snapshot_ts IS NOT NULL),
d AS (
  SELECT ingest_seq, video_id, snapshot_ts,
         (epoch_us(snapshot_ts) - epoch_us(lag(snapshot_ts) OVER w)) / 3600000000.0 AS dh,
         view_count - lag(view_count) OVER w AS dv
  FROM k WINDOW w AS (PARTITION BY video_id ORDER BY snapshot_ts, ingest_seq)
)
SELECT ingest_seq, video_id, snapshot_ts, dh, dv::BIGINT AS dv, CASE WHEN dh > 0 THEN dv / dh END AS vph FROM d
