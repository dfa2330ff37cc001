-- Each author's posts (latest version by retrieved_on), split where more than 1800 seconds pass between two.
WITH every AS (
    SELECT name, author, community, created_utc, retrieved_on FROM forum_comments
    UNION ALL
    SELECT name, author, community, created_utc, retrieved_on FROM forum_submissions
),
latest AS (
    SELECT * FROM every QUALIFY row_number() OVER (PARTITION BY name ORDER BY retrieved_on DESC) = 1
),
marked AS (
    SELECT author, community, created_utc,
           coalesce(created_utc - lag(created_utc) OVER (PARTITION BY author ORDER BY created_utc) > 1800, true) AS begins
    FROM latest WHERE author <> '[deleted]' AND created_utc IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY author ORDER BY created_utc ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT author, min(created_utc) AS start_utc, max(created_utc) AS end_utc, count(*) AS posts,
       count(DISTINCT community) AS communities
FROM numbered GROUP BY author, session
