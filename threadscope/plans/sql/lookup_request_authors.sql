-- Each request's author id, or why it cannot be served.
WITH act AS (
    SELECT 'comments' AS source, name, author, community FROM forum_comments
    UNION ALL
    SELECT 'submissions' AS source, name, author, community FROM forum_submissions
),
a AS (SELECT author, CAST(row_number() OVER (ORDER BY author COLLATE "binary") - 1 AS INTEGER) AS author_id
      FROM (SELECT DISTINCT author FROM act WHERE author IS NOT NULL))
SELECT r.request_id, r.author, a.author_id,
       CASE WHEN r.author IS NULL THEN 'null_author'
            WHEN a.author_id IS NULL THEN 'unknown_author'
            WHEN r.n IS NULL OR r.n < 1 THEN 'bad_n' ELSE 'ok' END AS status
FROM recommend_requests r LEFT JOIN a ON a.author = r.author
