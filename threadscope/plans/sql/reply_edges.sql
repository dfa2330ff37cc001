-- One edge per comment name, parent = smallest non-null parent_id.
SELECT name, min(parent_id) AS parent_id FROM forum_comments GROUP BY name
