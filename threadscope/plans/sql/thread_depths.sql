-- Per thread: comments, deepest chain, and names whose chain never ends.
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
),
threads AS (SELECT name, min(link_id) AS link_id FROM forum_comments GROUP BY name)
SELECT t.link_id, count(*) AS comments,
       CAST(max(CASE WHEN c.ends THEN c.names END) AS INTEGER) AS max_depth,
       count(*) FILTER (WHERE NOT c.ends) AS capped
FROM threads t JOIN chains c ON c.start = t.name GROUP BY t.link_id
