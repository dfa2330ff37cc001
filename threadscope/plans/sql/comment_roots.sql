-- Where each comment's chain ends and after how many links; null for chains that never end.
WITH RECURSIVE nodes AS (SELECT name, min(parent_id) AS parent_id FROM forum_comments GROUP BY name),
walk(start, cur) AS (
    SELECT name, name FROM nodes
    UNION
    SELECT w.start, n.parent_id
    FROM walk w JOIN nodes n ON n.name = w.cur JOIN nodes p ON p.name = n.parent_id
),
chains AS (
    SELECT w.start, count(*) AS names,
           max(CASE WHEN n.parent_id IS NULL OR p.name IS NULL THEN w.cur END) AS last_name,
           max(CASE WHEN n.parent_id IS NULL OR p.name IS NULL THEN n.parent_id END) AS last_parent,
           bool_or(n.parent_id IS NULL OR p.name IS NULL) AS ends
    FROM walk w JOIN nodes n ON n.name = w.cur LEFT JOIN nodes p ON p.name = n.parent_id
    GROUP BY w.start
)
SELECT start AS name,
       CASE WHEN NOT ends THEN NULL WHEN last_parent IS NULL THEN last_name ELSE last_parent END AS root,
       CAST(CASE WHEN NOT ends THEN NULL WHEN last_parent IS NULL THEN names - 1 ELSE names END AS INTEGER) AS hops
FROM chains
