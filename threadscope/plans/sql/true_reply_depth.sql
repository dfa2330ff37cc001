-- True depth per seed: hops until the chain leaves the table.
WITH RECURSIVE nodes AS (
    SELECT name, min(parent_id) AS parent_id, bool_or((body IS NOT NULL AND (strpos(lower(body), 'hitler') > 0 OR strpos(lower(body), 'nazi') > 0) AND (strpos(lower(body), chr(10)) = 0 OR strpos(lower(body), chr(10)) = length(body)))) AS is_seed,
           min(community) AS community, min(created_utc) AS created_utc
    FROM forum_comments GROUP BY name
),
walk(seed, name, parent_id, hop) AS (
    SELECT name, name, parent_id, 1 FROM nodes WHERE is_seed
    UNION ALL
    SELECT w.seed, n.name, n.parent_id, w.hop + 1
    FROM walk w JOIN nodes n ON n.name = w.parent_id
    WHERE w.hop <= 100
)
SELECT seed, CAST(CASE WHEN max(hop) <= 100 THEN max(hop) END AS INTEGER) AS depth, max(hop) > 100 AS capped
FROM walk GROUP BY seed
