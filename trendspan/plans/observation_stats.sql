-- Distribution of rows per video (repeats included).
WITH per AS (
  SELECT video_id, count(*) AS n FROM chart_snapshots WHERE video_id IS NOT NULL GROUP BY video_id
)
SELECT count(*)::BIGINT AS count, avg(n) AS mean, stddev_samp(n) AS std, min(n)::DOUBLE AS min,
       quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75,
       max(n)::DOUBLE AS max
FROM per
