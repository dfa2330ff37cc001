-- Deleted authors and removed bodies per community, latest versions.
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY retrieved_on DESC) AS rn
                   FROM forum_comments) WHERE rn = 1
)
SELECT community, count(*) AS comments,
       count(*) FILTER (WHERE author = '[deleted]') AS deleted_authors,
       count(*) FILTER (WHERE body IN ('[deleted]', '[removed]')) AS removed_bodies,
       (count(*) FILTER (WHERE body IN ('[deleted]', '[removed]')))::DOUBLE / count(*) AS removed_share
FROM latest GROUP BY community
