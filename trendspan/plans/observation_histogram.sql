-- Videos per number of rows.
WITH per AS (
  SELECT video_id, count(*) AS n FROM chart_snapshots WHERE video_id IS NOT NULL GROUP BY video_id
)
SELECT n::BIGINT AS n_observations, count(*)::BIGINT AS videos FROM per GROUP BY n
