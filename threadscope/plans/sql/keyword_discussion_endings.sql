-- Comments by depth, with and without a keyword: how many are answered, and how many others follow below on average.
WITH RECURSIVE names AS (
    SELECT name, min(parent_id) AS parent_id,
           coalesce(bool_or(regexp_full_match(lower(body), '[^\n]*(hitler|nazi)[^\n]*\n?')), false) AS keyword
    FROM forum_comments GROUP BY name
),
placed AS (
    SELECT n.name, n.keyword, 1 AS depth FROM names n LEFT JOIN names p ON p.name = n.parent_id WHERE p.name IS NULL
    UNION ALL
    SELECT n.name, n.keyword, p.depth + 1 FROM placed p JOIN names n ON n.parent_id = p.name
),
held AS (
    SELECT name, name AS above FROM placed
    UNION ALL
    SELECT h.name, n.parent_id FROM held h JOIN names n ON n.name = h.above JOIN names p ON p.name = n.parent_id
),
below AS (SELECT above AS name, count(*) - 1 AS following FROM held GROUP BY above)
SELECT depth, keyword, count(*) AS comments, count(*) FILTER (following > 0) AS answered, avg(following) AS mean_following
FROM placed JOIN below USING (name) GROUP BY depth, keyword
