-- Every stored comment row whose single-line body contains a keyword.
SELECT name, parent_id, community, created_utc, retrieved_on FROM forum_comments WHERE (body IS NOT NULL AND (strpos(lower(body), 'hitler') > 0 OR strpos(lower(body), 'nazi') > 0) AND (strpos(lower(body), chr(10)) = 0 OR strpos(lower(body), chr(10)) = length(body)))
