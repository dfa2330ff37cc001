-- Typed posts from dump lines holding one JSON object.
WITH objects AS (
    SELECT line_no, dump, line FROM dump_lines
    WHERE json_valid(line) AND coalesce(try(json_type(line)) = 'OBJECT', false)
      AND regexp_full_match(line, '\s*\{.*\}\s*', 's')
)
SELECT line_no, dump,
       CASE WHEN starts_with(json_extract_string(line, '$.name'), 't1_') THEN 'comment'
            WHEN starts_with(json_extract_string(line, '$.name'), 't3_') THEN 'submission' END AS kind,
       json_extract_string(line, '$.name') AS name,
       json_extract_string(line, '$.parent_id') AS parent_id,
       json_extract_string(line, '$.link_id') AS link_id,
       json_extract_string(line, '$.author') AS author,
       json_extract_string(line, '$.community') AS community,
       json_extract_string(line, '$.body') AS body,
       json_extract_string(line, '$.title') AS title,
       json_extract_string(line, '$.selftext') AS selftext,
       CAST(trunc(TRY_CAST(try(json_extract_string(line, '$.score')) AS DOUBLE)) AS BIGINT) AS score, CAST(trunc(TRY_CAST(try(json_extract_string(line, '$.created_utc')) AS DOUBLE)) AS BIGINT) AS created_utc, CAST(trunc(TRY_CAST(try(json_extract_string(line, '$.retrieved_on')) AS DOUBLE)) AS BIGINT) AS retrieved_on
FROM objects
