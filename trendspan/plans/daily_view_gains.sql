-- Views gained on each UTC day and category: each change between two counts is spread evenly over the time between them.
WITH k AS (SELECT * FROM chart_snapshots WHERE video_id IS NOT NULL AND snapshot_ts IS NOT NULL),
firsts AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY video_id, snapshot_ts ORDER BY ingest_seq) = 1),
spans AS (SELECT video_id, snapshot_ts AS e, lag(snapshot_ts) OVER w AS s, view_count - lag(view_count) OVER w AS gain
          FROM firsts WHERE view_count IS NOT NULL WINDOW w AS (PARTITION BY video_id ORDER BY snapshot_ts)),
dealt AS (SELECT *, unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d
          FROM spans WHERE s IS NOT NULL),
cat AS (SELECT video_id, first(category_id ORDER BY snapshot_ts, ingest_seq) FILTER (WHERE category_id IS NOT NULL) AS c
        FROM k GROUP BY video_id)
SELECT d::DATE AS day, coalesce(c, 'unknown') AS category_id, count(DISTINCT video_id) AS videos,
       sum(gain * (epoch_us(least(e, d + INTERVAL 1 DAY)) - epoch_us(greatest(s, d))) / (epoch_us(e) - epoch_us(s))::DOUBLE) AS views_gained
FROM dealt JOIN cat USING (video_id)
GROUP BY ALL
