-- Known-pair ratings with names replaced by dense ids.
WITH act AS (
    SELECT 'comments' AS source, name, author, community FROM forum_comments
    UNION ALL
    SELECT 'submissions' AS source, name, author, community FROM forum_submissions
),
ratings AS (SELECT author, community, CAST(sum(CASE WHEN starts_with(name, 't1_') THEN 1 WHEN starts_with(name, 't3_') THEN 2 ELSE 0 END) AS BIGINT) AS rating FROM act GROUP BY author, community),
a AS (SELECT author, CAST(row_number() OVER (ORDER BY author COLLATE "binary") - 1 AS INTEGER) AS author_id
      FROM (SELECT DISTINCT author FROM act WHERE author IS NOT NULL)),
c AS (SELECT community, CAST(row_number() OVER (ORDER BY community COLLATE "binary") - 1 AS INTEGER) AS community_id
      FROM (SELECT DISTINCT community FROM act WHERE community IS NOT NULL))
SELECT a.author_id, c.community_id, r.rating
FROM ratings r JOIN a ON a.author = r.author JOIN c ON c.community = r.community
