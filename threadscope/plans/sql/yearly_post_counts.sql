-- Stored rows and distinct names per UTC year and kind.
WITH posts AS (
    SELECT name, author, community, score, created_utc, retrieved_on FROM forum_comments
    UNION ALL
    SELECT name, author, community, score, created_utc, retrieved_on FROM forum_submissions
)
SELECT CASE WHEN created_utc IS NULL THEN NULL ELSE CAST(year(make_date(1970,1,1) + CAST(floor(created_utc / 86400) AS INTEGER)) AS INTEGER) END AS year,
       CASE WHEN starts_with(name, 't1_') THEN 'comment' WHEN starts_with(name, 't3_') THEN 'submission'
            ELSE 'other' END AS kind,
       count(*) AS rows, count(DISTINCT name) AS names
FROM posts GROUP BY 1, 2
