-- Distinct replying comment names per parent.
WITH edges AS (SELECT name, min(parent_id) AS parent_id FROM forum_comments GROUP BY name)
SELECT parent_id, count(*) AS replies FROM edges WHERE parent_id IS NOT NULL GROUP BY parent_id
