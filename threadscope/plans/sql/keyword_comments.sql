-- Seed names: a row whose single-line body contains hitler or nazi.
WITH nodes AS (
    SELECT name, min(parent_id) AS parent_id, bool_or((body IS NOT NULL AND (strpos(lower(body), 'hitler') > 0 OR strpos(lower(body), 'nazi') > 0) AND (strpos(lower(body), chr(10)) = 0 OR strpos(lower(body), chr(10)) = length(body)))) AS is_seed,
           min(community) AS community, min(created_utc) AS created_utc
    FROM forum_comments GROUP BY name
)
SELECT name, parent_id FROM nodes WHERE is_seed
