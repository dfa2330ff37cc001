-- Per submission: when it was posted, when the first comment under it came, and the seconds between.
WITH posted AS (SELECT name, min(created_utc) AS posted_utc FROM forum_submissions GROUP BY name),
replied AS (SELECT parent_id AS name, min(created_utc) AS first_reply_utc FROM forum_comments GROUP BY parent_id)
SELECT name, posted_utc, first_reply_utc, first_reply_utc - posted_utc AS delay
FROM posted LEFT JOIN replied USING (name)
