-- Per word of the dumped comments' bodies: distinct comment names holding it, and the first dump that shows it.
-- A dotted capital I becomes an i and a combining dot, which lower() here would drop.
WITH posts AS (
    SELECT dump, json_extract_string(j, '$.name') AS name, json_extract_string(j, '$.body') AS body
    FROM (SELECT dump, TRY_CAST(line AS JSON) AS j FROM dump_lines WHERE starts_with(dump, 'comments_'))
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
),
words AS (
    SELECT unnest(regexp_extract_all(lower(replace(body, 'İ', 'i' || chr(775))), '[\p{L}\p{M}\p{N}]+')) AS word, name, dump
    FROM posts WHERE name IS NOT NULL AND body IS NOT NULL
)
SELECT word, count(DISTINCT name) AS comments, min(dump) AS first_dump FROM words GROUP BY word
