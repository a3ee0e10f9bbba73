-- The 80 most frequent tags over all baskets, repeats counting, ties by tag.
WITH b AS ({tag_baskets}),
c AS (SELECT tag, count(*) AS occurrences FROM (SELECT unnest(items) AS tag FROM b) GROUP BY tag)
SELECT (row_number() OVER (ORDER BY occurrences DESC, tag))::INTEGER AS rank, tag, occurrences::BIGINT AS occurrences
FROM c ORDER BY occurrences DESC, tag LIMIT 80
