-- Distinct real authors and rows per UTC month.
WITH posts AS (
    SELECT name, author, community, score, created_utc, retrieved_on FROM forum_comments
    UNION ALL
    SELECT name, author, community, score, created_utc, retrieved_on FROM forum_submissions
)
SELECT strftime(make_date(1970,1,1) + CAST(floor(created_utc / 86400) AS INTEGER), '%Y-%m') AS month,
       count(DISTINCT CASE WHEN author <> '[deleted]' THEN author END) AS authors, count(*) AS posts
FROM posts WHERE created_utc IS NOT NULL GROUP BY 1
