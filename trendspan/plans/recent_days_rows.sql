-- Dated rows within 30 days of the latest snapshot time, bound inclusive.
SELECT * FROM chart_snapshots
WHERE snapshot_ts >= (SELECT max(snapshot_ts) FROM chart_snapshots) - INTERVAL 30 DAY
