-- Latest hand label per video (ties: greatest text), trimmed, first letter upper, rest lower.
SELECT video_id,
       upper(substr(trim(archetype), 1, 1)) || lower(substr(trim(archetype), 2)) AS archetype
FROM archetype_labels
WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY labeled_at DESC, archetype DESC) = 1
