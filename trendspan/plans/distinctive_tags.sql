-- Per K-Means cluster, up to eight tags with count >= 3 and lift > 1.5 against all labelled videos.
WITH b AS ({tag_baskets}),
km AS (SELECT DISTINCT video_id, cluster::INTEGER AS cluster FROM video_clusters WHERE method = 'kmeans'),
j AS (SELECT km.cluster, b.video_id, list_distinct(b.items) AS tags FROM b JOIN km USING (video_id)),
total AS (SELECT count(*) AS n FROM j),
size AS (SELECT cluster, count(*) AS cn FROM j GROUP BY ALL),
t AS (SELECT cluster, video_id, unnest(tags) AS tag FROM j),
overall AS (SELECT tag, count(*) AS tn FROM t GROUP BY ALL),
per AS (SELECT cluster, tag, count(*) AS cnt FROM t GROUP BY ALL),
scored AS (SELECT per.cluster, per.tag, per.cnt, per.cnt / size.cn AS pct,
                  (per.cnt / size.cn) / (overall.tn / total.n) AS lift
           FROM per JOIN size USING (cluster) JOIN overall USING (tag), total
           WHERE per.cnt >= 3),
kept AS (SELECT * FROM scored WHERE lift > 1.5
         QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY lift DESC, cnt DESC, tag) <= 8)
SELECT cluster, (row_number() OVER (PARTITION BY cluster ORDER BY lift DESC, cnt DESC, tag))::INTEGER AS rank,
       tag, cnt::BIGINT AS count, pct, lift
FROM kept
