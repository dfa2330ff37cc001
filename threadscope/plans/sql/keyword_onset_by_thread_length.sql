-- Per length k: threads with k comments or more, and those with a keyword comment among their first k.
WITH names AS (
    SELECT name, min(link_id) AS link_id, min(created_utc) AS created_utc,
           bool_or((body IS NOT NULL AND (strpos(lower(body), 'hitler') > 0 OR strpos(lower(body), 'nazi') > 0) AND (strpos(lower(body), chr(10)) = 0 OR strpos(lower(body), chr(10)) = length(body)))) AS is_seed
    FROM forum_comments GROUP BY name
),
places AS (
    SELECT link_id, is_seed, row_number() OVER (PARTITION BY link_id ORDER BY created_utc, name) AS k
    FROM names WHERE created_utc IS NOT NULL
),
sofar AS (
    SELECT k, bool_or(is_seed) OVER (PARTITION BY link_id ORDER BY k) AS reached FROM places
)
SELECT k, count(*) AS threads, count(*) FILTER (WHERE reached) AS reached,
       count(*) FILTER (WHERE reached) / count(*) AS share
FROM sofar GROUP BY k
