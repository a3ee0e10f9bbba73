-- Per K-Means cluster, tag pairs found together in at least three baskets, weighted by lift.
WITH b AS ({tag_baskets}),
km AS (SELECT DISTINCT video_id, cluster::INTEGER AS cluster FROM video_clusters WHERE method = 'kmeans'),
j AS (SELECT km.cluster, b.video_id, list_distinct(b.items) AS tags FROM b JOIN km USING (video_id)),
n AS (SELECT cluster, count(*) AS n FROM j WHERE len(tags) > 0 GROUP BY ALL),
t AS (SELECT cluster, video_id, unnest(tags) AS tag FROM j),
single AS (SELECT cluster, tag, count(*) AS c FROM t GROUP BY ALL),
pairs AS (SELECT a.cluster, a.tag AS tag_a, b.tag AS tag_b, count(*) AS cnt
          FROM t a JOIN t b ON a.cluster = b.cluster AND a.video_id = b.video_id AND a.tag < b.tag
          GROUP BY ALL HAVING count(*) >= 3)
SELECT p.cluster, p.tag_a, p.tag_b, p.cnt::BIGINT AS count, p.cnt * n.n / (sa.c * sb.c) AS lift
FROM pairs p JOIN n USING (cluster)
JOIN single sa ON sa.cluster = p.cluster AND sa.tag = p.tag_a
JOIN single sb ON sb.cluster = p.cluster AND sb.tag = p.tag_b
