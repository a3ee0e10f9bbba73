-- Members and share of every cluster of every stored method.
WITH l AS (SELECT DISTINCT method, video_id, cluster FROM video_clusters),
c AS (SELECT method, cluster::INTEGER AS cluster, count(*) AS n FROM l GROUP BY method, cluster)
SELECT method, cluster, n::BIGINT AS n_videos, n / sum(n) OVER (PARTITION BY method) AS share FROM c
