-- Dense community ids in code-point order.
WITH act AS (
    SELECT 'comments' AS source, name, author, community FROM forum_comments
    UNION ALL
    SELECT 'submissions' AS source, name, author, community FROM forum_submissions
)
SELECT community, CAST(row_number() OVER (ORDER BY community COLLATE "binary") - 1 AS INTEGER) AS community_id
FROM (SELECT DISTINCT community FROM act WHERE community IS NOT NULL)
