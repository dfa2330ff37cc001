-- Walk distance per seed, stopping at ground covered in fewer hops.
WITH RECURSIVE nodes AS (
    SELECT name, min(parent_id) AS parent_id, bool_or((body IS NOT NULL AND (strpos(lower(body), 'hitler') > 0 OR strpos(lower(body), 'nazi') > 0) AND (strpos(lower(body), chr(10)) = 0 OR strpos(lower(body), chr(10)) = length(body)))) AS is_seed,
           min(community) AS community, min(created_utc) AS created_utc
    FROM forum_comments GROUP BY name
),
walk(seed, name, parent_id, hop) AS (
    SELECT name, name, parent_id, 0 FROM nodes WHERE is_seed
    UNION ALL
    SELECT w.seed, n.name, n.parent_id, w.hop + 1
    FROM walk w JOIN nodes n ON n.name = w.parent_id
    WHERE w.hop < 100
),
first_seen AS (SELECT name, min(hop) AS hop FROM walk GROUP BY name),
walks AS (
    SELECT seed, CAST(CASE WHEN count(*) <= 100 THEN count(*) END AS INTEGER) AS depth,
           count(*) > 100 AS capped
    FROM walk JOIN first_seen USING (name, hop)
    GROUP BY seed
)
SELECT seed, depth, capped FROM walks
