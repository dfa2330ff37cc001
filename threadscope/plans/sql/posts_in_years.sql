-- Submissions created in UTC year 2006, tagged with the year.
SELECT *, CAST(year(make_date(1970,1,1) + CAST(floor(created_utc / 86400) AS INTEGER)) AS INTEGER) AS year FROM forum_submissions
WHERE created_utc IS NOT NULL AND CAST(year(make_date(1970,1,1) + CAST(floor(created_utc / 86400) AS INTEGER)) AS INTEGER) = 2006
