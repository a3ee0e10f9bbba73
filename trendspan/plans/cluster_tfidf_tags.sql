-- Per K-Means cluster, the five tags of highest TF-IDF, each cluster taken as one document.
WITH b AS ({tag_baskets}),
km AS (SELECT DISTINCT video_id, cluster::INTEGER AS cluster FROM video_clusters WHERE method = 'kmeans'),
t AS (SELECT km.cluster, unnest(b.items) AS tag FROM b JOIN km USING (video_id)),
occ AS (SELECT cluster, tag, count(*) AS c FROM t GROUP BY cluster, tag),
tf AS (SELECT cluster, tag, c / sum(c) OVER (PARTITION BY cluster) AS tf FROM occ),
df AS (SELECT tag, count(DISTINCT cluster) AS df FROM t GROUP BY ALL),
kk AS (SELECT count(DISTINCT cluster) AS k FROM t),
s AS (SELECT tf.cluster, tf.tag, tf.tf * ln(kk.k / df.df) AS tfidf FROM tf JOIN df USING (tag), kk),
kept AS (SELECT * FROM s WHERE tfidf > 0
         QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY tfidf DESC, tag) <= 5)
SELECT cluster, (row_number() OVER (PARTITION BY cluster ORDER BY tfidf DESC, tag))::INTEGER AS rank, tag, tfidf
FROM kept
