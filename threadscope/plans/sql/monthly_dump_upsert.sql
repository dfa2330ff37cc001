-- Current posts after upserting every dump: latest retrieved_on, ties to greater line_no.
WITH objects AS (
    SELECT line_no, dump, line FROM dump_lines
    WHERE json_valid(line) AND coalesce(try(json_type(line)) = 'OBJECT', false)
      AND regexp_full_match(line, '\s*\{.*\}\s*', 's')
),
parsed AS (
    SELECT json_extract_string(line, '$.name') AS name,
           json_extract_string(line, '$.author') AS author,
           json_extract_string(line, '$.community') AS community,
           CAST(trunc(TRY_CAST(try(json_extract_string(line, '$.score')) AS DOUBLE)) AS BIGINT) AS score, CAST(trunc(TRY_CAST(try(json_extract_string(line, '$.created_utc')) AS DOUBLE)) AS BIGINT) AS created_utc,
           CAST(trunc(TRY_CAST(try(json_extract_string(line, '$.retrieved_on')) AS DOUBLE)) AS BIGINT) AS retrieved_on, dump, line_no
    FROM objects
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY retrieved_on DESC NULLS LAST, line_no DESC) AS rn
    FROM parsed WHERE name IS NOT NULL
)
SELECT name,
       CASE WHEN starts_with(name, 't1_') THEN 'comment' WHEN starts_with(name, 't3_') THEN 'submission' END AS kind,
       author, community, score, created_utc, retrieved_on, dump, line_no
FROM ranked WHERE rn = 1
