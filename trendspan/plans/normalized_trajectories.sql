-- Hours since the video's first keyed row and views over the video's maximum.
WITH k AS (SELECT * FROM chart_snapshots WHERE video_id IS NOT NULL AND snapshot_ts IS NOT NULL),
w AS (SELECT *, min(snapshot_ts) OVER (PARTITION BY video_id) AS t0,
             max(view_count) OVER (PARTITION BY video_id) AS vmax FROM k)
SELECT ingest_seq, video_id, snapshot_ts,
       (epoch_us(snapshot_ts) - epoch_us(t0)) / 3600000000.0 AS hours_in,
       CASE WHEN vmax > 0 THEN view_count / vmax ELSE view_count::DOUBLE END AS view_norm
FROM w
