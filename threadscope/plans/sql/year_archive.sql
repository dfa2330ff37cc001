-- Submission dump lines of 2006 with their UTC year, lines unchanged.
WITH objects AS (
    SELECT line_no, dump, line FROM dump_lines
    WHERE json_valid(line) AND coalesce(try(json_type(line)) = 'OBJECT', false)
      AND regexp_full_match(line, '\s*\{.*\}\s*', 's')
),
dated AS (
    SELECT line, CAST(trunc(TRY_CAST(try(json_extract_string(line, '$.created_utc')) AS DOUBLE)) AS BIGINT) AS created_utc FROM objects WHERE dump LIKE 'submissions\_%' ESCAPE '\'
)
SELECT CAST(year(make_date(1970,1,1) + CAST(floor(created_utc / 86400) AS INTEGER)) AS INTEGER) AS year, line FROM dated
WHERE created_utc IS NOT NULL AND CAST(year(make_date(1970,1,1) + CAST(floor(created_utc / 86400) AS INTEGER)) AS INTEGER) = 2006
