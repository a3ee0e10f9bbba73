-- Kaplan-Meier curve of each K-Means cluster; videos on the latest snapshot have not left.
WITH seen AS (
    SELECT * FROM chart_snapshots WHERE video_id IS NOT NULL AND snapshot_ts IS NOT NULL
), labels AS (
    SELECT DISTINCT video_id, cluster FROM video_clusters WHERE method = 'kmeans'
), spans AS (
    SELECT cluster, video_id, datediff('second', min(snapshot_ts), max(snapshot_ts)) // 3600 AS hours,
           max(snapshot_ts) < (SELECT max(snapshot_ts) FROM seen) AS gone
    FROM seen JOIN labels USING (video_id) GROUP BY cluster, video_id
), steps AS (
    SELECT a.cluster, a.hours, count(*) AS at_risk, count(*) FILTER (WHERE b.gone AND b.hours = a.hours) AS departed
    FROM (SELECT DISTINCT cluster, hours FROM spans WHERE gone) a
    JOIN spans b ON b.cluster = a.cluster AND b.hours >= a.hours
    GROUP BY a.cluster, a.hours
)
SELECT cluster, hours, at_risk, departed,
       product(1 - departed / at_risk) OVER (PARTITION BY cluster ORDER BY hours) AS survival
FROM steps
