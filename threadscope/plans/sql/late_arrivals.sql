-- Rows crawled more than 90 days after posting, per UTC year.
SELECT CASE WHEN created_utc IS NULL THEN NULL ELSE CAST(year(make_date(1970,1,1) + CAST(floor(created_utc / 86400) AS INTEGER)) AS INTEGER) END AS year, count(*) AS rows,
       count(*) FILTER (WHERE retrieved_on - created_utc > 7776000) AS late,
       (count(*) FILTER (WHERE retrieved_on - created_utc > 7776000))::DOUBLE / count(*) AS late_share
FROM forum_comments GROUP BY 1
