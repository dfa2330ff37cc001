-- Names crawled at least twice, with first and last score (a copy with a score wins a tie).
WITH per AS (
    SELECT name, CAST(count(DISTINCT retrieved_on) AS INTEGER) AS versions,
           arg_min_null(score, [retrieved_on, CAST(score IS NULL AS BIGINT)]) AS first_score,
           arg_max_null(score, [retrieved_on, CAST(score IS NOT NULL AS BIGINT)]) AS last_score
    FROM forum_comments GROUP BY name
)
SELECT name, versions, first_score, last_score, last_score - first_score AS change
FROM per WHERE versions >= 2
