-- Mean score per UTC hour of day over dump lines holding one JSON object.
WITH objects AS (
    SELECT line_no, dump, line FROM dump_lines
    WHERE json_valid(line) AND coalesce(try(json_type(line)) = 'OBJECT', false)
      AND regexp_full_match(line, '\s*\{.*\}\s*', 's')
),
scored AS (
    SELECT CAST(trunc(TRY_CAST(try(json_extract_string(line, '$.created_utc')) AS DOUBLE)) AS BIGINT) AS created_utc, CAST(trunc(TRY_CAST(try(json_extract_string(line, '$.score')) AS DOUBLE)) AS BIGINT) AS score FROM objects
)
SELECT CAST(((created_utc % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS hour, sum(score) / count(*) AS avg_score
FROM scored WHERE created_utc IS NOT NULL AND score IS NOT NULL
GROUP BY 1
