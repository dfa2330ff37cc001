-- Mean score per community and UTC hour.
WITH posts AS (
    SELECT name, author, community, score, created_utc, retrieved_on FROM forum_comments
    UNION ALL
    SELECT name, author, community, score, created_utc, retrieved_on FROM forum_submissions
)
SELECT community, CAST(((created_utc % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS hour, count(*) AS posts, sum(score) / count(*) AS avg_score
FROM posts WHERE created_utc IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2
