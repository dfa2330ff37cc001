-- Names with a row whose body contains hitler or nazi on any line.
SELECT name, min(parent_id) AS parent_id FROM forum_comments GROUP BY name
HAVING bool_or(body IS NOT NULL AND (strpos(lower(body), 'hitler') > 0 OR strpos(lower(body), 'nazi') > 0))
