-- Comments whose parent is null, absent or of an unknown kind.
WITH edges AS (SELECT name, min(parent_id) AS parent_id FROM forum_comments GROUP BY name)
SELECT name, parent_id,
       CASE WHEN parent_id IS NULL THEN 'no_parent'
            WHEN starts_with(parent_id, 't1_') THEN 'missing_comment'
            WHEN starts_with(parent_id, 't3_') THEN 'missing_submission'
            ELSE 'bad_prefix' END AS reason
FROM edges e
WHERE parent_id IS NULL
   OR (starts_with(parent_id, 't1_') AND NOT EXISTS (SELECT 1 FROM edges p WHERE p.name = e.parent_id))
   OR (starts_with(parent_id, 't3_') AND NOT EXISTS (SELECT 1 FROM forum_submissions s WHERE s.name = e.parent_id))
   OR NOT (starts_with(parent_id, 't1_') OR starts_with(parent_id, 't3_'))
