-- Every snapshot row of a K-Means-labelled video with its cluster.
SELECT s.ingest_seq, s.video_id, s.snapshot_ts, s.view_count, c.cluster::INTEGER AS cluster
FROM chart_snapshots s
JOIN (SELECT DISTINCT video_id, cluster FROM video_clusters WHERE method = 'kmeans') c USING (video_id)
