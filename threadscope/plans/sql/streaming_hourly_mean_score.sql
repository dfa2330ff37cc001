-- Final state of the running hourly score over the comment stream.
SELECT CAST(((created_utc % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS hour, count(*) AS posts, sum(score) / count(*) AS avg_score
FROM forum_comments WHERE created_utc IS NOT NULL AND score IS NOT NULL GROUP BY 1
