-- The ten categories with the most snapshot rows, ties by category text.
SELECT category_id, count(*)::BIGINT AS rows
FROM chart_snapshots
WHERE category_id IS NOT NULL
GROUP BY category_id
ORDER BY rows DESC, category_id
LIMIT 10
