-- Summed weight per input table, author and community.
WITH act AS (
    SELECT 'comments' AS source, name, author, community FROM forum_comments
    UNION ALL
    SELECT 'submissions' AS source, name, author, community FROM forum_submissions
)
SELECT source, author, community, CAST(sum(CASE WHEN starts_with(name, 't1_') THEN 1 WHEN starts_with(name, 't3_') THEN 2 ELSE 0 END) AS BIGINT) AS rating FROM act GROUP BY 1, 2, 3
