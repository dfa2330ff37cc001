-- Rows and distinct authors per UTC clock hour of creation.
SELECT created_utc - ((created_utc % 3600 + 3600) % 3600) AS window_start, count(*) AS posts,
       count(DISTINCT author) AS authors
FROM forum_comments WHERE created_utc IS NOT NULL GROUP BY 1
