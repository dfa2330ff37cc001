-- Names on a reply cycle with the cycle's size.
WITH RECURSIVE nodes AS (SELECT name, min(parent_id) AS parent_id FROM forum_comments GROUP BY name),
walk(start, cur) AS (
    SELECT name, name FROM nodes
    UNION
    SELECT w.start, n.parent_id
    FROM walk w JOIN nodes n ON n.name = w.cur JOIN nodes p ON p.name = n.parent_id
)
SELECT w.start AS name, CAST(count(*) AS INTEGER) AS cycle_size
FROM walk w JOIN nodes n ON n.name = w.cur
GROUP BY w.start
HAVING bool_or(n.parent_id = w.start)
