-- Size and time span of the snapshot table.
SELECT count(*)::BIGINT AS rows,
       count(DISTINCT video_id)::BIGINT AS videos,
       count(DISTINCT snapshot_ts)::BIGINT AS snapshots,
       min(snapshot_ts) AS first_ts,
       max(snapshot_ts) AS last_ts
FROM chart_snapshots
