-- Pairs and distinct authors per rating value.
WITH act AS (
    SELECT 'comments' AS source, name, author, community FROM forum_comments
    UNION ALL
    SELECT 'submissions' AS source, name, author, community FROM forum_submissions
),
ratings AS (SELECT author, community, CAST(sum(CASE WHEN starts_with(name, 't1_') THEN 1 WHEN starts_with(name, 't3_') THEN 2 ELSE 0 END) AS BIGINT) AS rating FROM act GROUP BY author, community)
SELECT rating, count(*) AS pairs, count(DISTINCT author) AS authors
FROM ratings WHERE author IS NOT NULL AND community IS NOT NULL GROUP BY rating
