-- One row per (video_id, snapshot_ts): the first arrival (lowest ingest_seq), unchanged.
SELECT * FROM chart_snapshots
WHERE video_id IS NOT NULL AND snapshot_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id, snapshot_ts ORDER BY ingest_seq) = 1
