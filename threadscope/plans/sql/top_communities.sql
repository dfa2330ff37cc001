-- The 100 communities with the most distinct real authors.
WITH posts AS (
    SELECT name, author, community, score, created_utc, retrieved_on FROM forum_comments
    UNION ALL
    SELECT name, author, community, score, created_utc, retrieved_on FROM forum_submissions
),
per AS (
    SELECT community, count(DISTINCT CASE WHEN author <> '[deleted]' THEN author END) AS authors,
           count(*) AS posts
    FROM posts WHERE community IS NOT NULL GROUP BY community
)
SELECT CAST(row_number() OVER (ORDER BY authors DESC, posts DESC, community ASC) AS INTEGER) AS rank,
       community, authors, posts
FROM per ORDER BY rank LIMIT 100
