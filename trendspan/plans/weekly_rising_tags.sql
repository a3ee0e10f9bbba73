-- Per week, the ten tags whose share of the charting videos rose most since the week before.
WITH k AS (SELECT * FROM chart_snapshots WHERE video_id IS NOT NULL AND snapshot_ts IS NOT NULL),
on_chart AS (SELECT DISTINCT video_id, date_trunc('week', snapshot_ts)::TIMESTAMPTZ AS week FROM k),
weeks AS (SELECT week, count(*) AS n FROM on_chart GROUP BY week),
tags AS (SELECT DISTINCT video_id, unnest(string_split(t, '|')) AS tag
         FROM (SELECT video_id, first(tags ORDER BY snapshot_ts, ingest_seq) FILTER (WHERE tags IS NOT NULL) AS t FROM k GROUP BY video_id)),
shares AS (SELECT week, tag, count(*) AS videos, count(*) / any_value(n)::DOUBLE AS share
           FROM on_chart JOIN tags USING (video_id) JOIN weeks USING (week) WHERE tag <> '' GROUP BY week, tag),
rises AS (SELECT a.week, a.tag, a.videos, a.share, a.share - coalesce(b.share, 0) AS rise
          FROM shares a JOIN weeks w ON w.week = a.week - INTERVAL 7 DAY
          LEFT JOIN shares b ON b.week = w.week AND b.tag = a.tag)
SELECT week, row_number() OVER (PARTITION BY week ORDER BY round(rise, 9) DESC, videos DESC, tag) AS rank, tag, videos, share, rise
FROM rises WHERE rise > 0 QUALIFY rank <= 10
