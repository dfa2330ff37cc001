-- Each community's UTC hour with the highest mean score, ties to the smaller hour.
WITH posts AS (
    SELECT name, author, community, score, created_utc, retrieved_on FROM forum_comments
    UNION ALL
    SELECT name, author, community, score, created_utc, retrieved_on FROM forum_submissions
),
hourly AS (
    SELECT community, CAST(((created_utc % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS hour, count(*) AS posts, sum(score) / count(*) AS avg_score
    FROM posts WHERE created_utc IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY community ORDER BY avg_score DESC, hour ASC) AS rn FROM hourly
)
SELECT community, hour AS best_hour, avg_score, posts FROM ranked WHERE rn = 1
