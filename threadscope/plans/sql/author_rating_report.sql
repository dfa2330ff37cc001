-- Each author's three top-rated communities as report text.
WITH act AS (
    SELECT 'comments' AS source, name, author, community FROM forum_comments
    UNION ALL
    SELECT 'submissions' AS source, name, author, community FROM forum_submissions
),
ratings AS (SELECT author, community, CAST(sum(CASE WHEN starts_with(name, 't1_') THEN 1 WHEN starts_with(name, 't3_') THEN 2 ELSE 0 END) AS BIGINT) AS rating FROM act GROUP BY author, community),
ranked AS (
    SELECT author, community,
           row_number() OVER (PARTITION BY author ORDER BY rating DESC, community COLLATE "binary" ASC) - 1 AS rank
    FROM ratings WHERE author IS NOT NULL AND community IS NOT NULL
)
SELECT author, 'Recommendations for /u/' || author || ':' || chr(10) ||
       string_agg(CAST(rank AS VARCHAR) || ': /r/' || community || chr(10), '' ORDER BY rank) AS report
FROM ranked WHERE rank < 3 GROUP BY author
