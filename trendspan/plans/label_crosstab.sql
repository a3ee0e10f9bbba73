-- Hand-labelled archetype against K-Means cluster, with margins.
WITH truth AS ({hand_labels}),
km AS (SELECT DISTINCT video_id, cluster FROM video_clusters WHERE method = 'kmeans'),
j AS (SELECT t.archetype AS truth, k.cluster::INTEGER AS cluster FROM truth t JOIN km k USING (video_id))
SELECT truth, cluster, count(*)::BIGINT AS count FROM j GROUP BY CUBE (truth, cluster)
