-- Dense author ids in code-point order.
WITH act AS (
    SELECT 'comments' AS source, name, author, community FROM forum_comments
    UNION ALL
    SELECT 'submissions' AS source, name, author, community FROM forum_submissions
)
SELECT author, CAST(row_number() OVER (ORDER BY author COLLATE "binary") - 1 AS INTEGER) AS author_id
FROM (SELECT DISTINCT author FROM act WHERE author IS NOT NULL)
