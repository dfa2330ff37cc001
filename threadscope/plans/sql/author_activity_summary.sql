-- Per author over the latest version of each post.
WITH posts AS (
    SELECT name, author, community, score, created_utc, retrieved_on FROM forum_comments
    UNION ALL
    SELECT name, author, community, score, created_utc, retrieved_on FROM forum_submissions
),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY retrieved_on DESC) AS rn FROM posts)
    WHERE rn = 1
)
SELECT author,
       count(*) FILTER (WHERE starts_with(name, 't1_')) AS comments,
       count(*) FILTER (WHERE starts_with(name, 't3_')) AS submissions,
       count(DISTINCT community) AS communities,
       min(created_utc) AS first_utc, max(created_utc) AS last_utc
FROM latest WHERE author IS NOT NULL GROUP BY author
