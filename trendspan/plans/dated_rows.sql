-- Rows with a snapshot time, unchanged.
SELECT * FROM chart_snapshots WHERE snapshot_ts IS NOT NULL
