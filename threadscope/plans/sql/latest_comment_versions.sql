-- One row per comment name: its most recently crawled version.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY retrieved_on DESC) AS rn FROM forum_comments)
WHERE rn = 1
