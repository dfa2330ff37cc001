-- Share of each UTC month's comment names that are keyword seeds.
WITH nodes AS (
    SELECT name, bool_or((body IS NOT NULL AND (strpos(lower(body), 'hitler') > 0 OR strpos(lower(body), 'nazi') > 0) AND (strpos(lower(body), chr(10)) = 0 OR strpos(lower(body), chr(10)) = length(body)))) AS is_seed, min(created_utc) AS created_utc
    FROM forum_comments GROUP BY name
)
SELECT CASE WHEN created_utc IS NULL THEN NULL
            ELSE strftime(make_date(1970,1,1) + CAST(floor(created_utc / 86400) AS INTEGER), '%Y-%m') END AS month,
       count(*) AS comments, count(*) FILTER (WHERE is_seed) AS matches,
       (count(*) FILTER (WHERE is_seed))::DOUBLE / count(*) AS rate
FROM nodes GROUP BY 1
