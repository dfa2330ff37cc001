-- Weight of every stored post row.
WITH act AS (
    SELECT 'comments' AS source, name, author, community FROM forum_comments
    UNION ALL
    SELECT 'submissions' AS source, name, author, community FROM forum_submissions
)
SELECT source, name, author, community, CAST(CASE WHEN starts_with(name, 't1_') THEN 1 WHEN starts_with(name, 't3_') THEN 2 ELSE 0 END AS INTEGER) AS weight FROM act
