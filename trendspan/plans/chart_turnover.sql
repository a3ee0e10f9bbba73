-- Videos that enter, return, leave and stay from each snapshot to the next.
WITH seen AS (
    SELECT DISTINCT video_id, snapshot_ts FROM chart_snapshots
    WHERE video_id IS NOT NULL AND snapshot_ts IS NOT NULL
), runs AS (
    SELECT snapshot_ts, count(*) AS videos, lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS before_ts,
           lag(count(*)) OVER (ORDER BY snapshot_ts) AS videos_before
    FROM seen GROUP BY snapshot_ts
), firsts AS (
    SELECT video_id, min(snapshot_ts) AS first_ts FROM seen GROUP BY video_id
), moves AS (
    SELECT s.snapshot_ts,
           count(*) FILTER (WHERE f.first_ts = s.snapshot_ts) AS entered,
           count(p.video_id) AS stayed
    FROM seen s JOIN runs r USING (snapshot_ts) JOIN firsts f USING (video_id)
    LEFT JOIN seen p ON p.video_id = s.video_id AND p.snapshot_ts = r.before_ts
    GROUP BY s.snapshot_ts
)
SELECT snapshot_ts, videos, entered, videos - entered - stayed AS returned,
       coalesce(videos_before - stayed, 0) AS departed, stayed / videos_before AS kept_share
FROM runs JOIN moves USING (snapshot_ts)
