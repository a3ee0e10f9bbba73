-- Members and element-wise mean vector of every cluster (noise excluded).
WITH l AS (SELECT DISTINCT method, video_id, cluster FROM video_clusters WHERE cluster <> -1),
j AS (SELECT l.method, l.cluster::INTEGER AS cluster, l.video_id, v.vec FROM l JOIN video_vectors v USING (video_id)),
e AS (SELECT method, cluster, video_id, unnest(vec) AS x, generate_subscripts(vec, 1) AS i FROM j),
m AS (SELECT method, cluster, i, avg(x) AS mx FROM e GROUP BY method, cluster, i),
n AS (SELECT method, cluster, count(*)::BIGINT AS n FROM j GROUP BY method, cluster)
SELECT m.method, m.cluster, n.n, list(mx ORDER BY i) AS centroid
FROM m JOIN n USING (method, cluster)
GROUP BY m.method, m.cluster, n.n
