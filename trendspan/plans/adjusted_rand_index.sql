-- Adjusted Rand index between stored methods, and between K-Means and the hand labels.
WITH l AS (SELECT DISTINCT method, video_id, cluster::VARCHAR AS label FROM video_clusters),
truth AS (SELECT 'truth' AS method, video_id, lower(archetype) AS label FROM ({hand_labels})),
all_l AS (SELECT * FROM l UNION ALL SELECT * FROM truth),
pairs AS (SELECT * FROM (VALUES ('kmeans', 'ward'), ('kmeans', 'dbscan'), ('ward', 'dbscan'), ('kmeans', 'truth'))
          p(method_a, method_b)),
j AS (SELECT p.method_a, p.method_b, a.label AS la, b.label AS lb
      FROM pairs p JOIN all_l a ON a.method = p.method_a JOIN all_l b ON b.method = p.method_b
      AND a.video_id = b.video_id),
cells AS (SELECT method_a, method_b, la, lb, count(*)::DOUBLE AS nij FROM j GROUP BY ALL),
sums AS (
  SELECT method_a, method_b, sum(nij * (nij - 1) / 2) AS i_sum, sum(nij) AS n FROM cells GROUP BY ALL),
rows_ AS (SELECT method_a, method_b, sum(a * (a - 1) / 2) AS a_sum FROM
          (SELECT method_a, method_b, la, sum(nij) AS a FROM cells GROUP BY ALL) GROUP BY ALL),
cols_ AS (SELECT method_a, method_b, sum(b * (b - 1) / 2) AS b_sum FROM
          (SELECT method_a, method_b, lb, sum(nij) AS b FROM cells GROUP BY ALL) GROUP BY ALL),
t AS (SELECT s.*, r.a_sum, c.b_sum, r.a_sum * c.b_sum / (s.n * (s.n - 1) / 2) AS e
      FROM sums s JOIN rows_ r USING (method_a, method_b) JOIN cols_ c USING (method_a, method_b))
SELECT p.method_a, p.method_b,
       CASE WHEN t.n IS NULL THEN NULL
            WHEN (t.a_sum + t.b_sum) / 2 - t.e = 0 THEN 1.0
            ELSE (t.i_sum - t.e) / ((t.a_sum + t.b_sum) / 2 - t.e) END AS ari,
       coalesce(t.n, 0)::BIGINT AS n
FROM pairs p LEFT JOIN t USING (method_a, method_b)
