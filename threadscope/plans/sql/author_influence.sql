-- Weighted PageRank of authors over replies, summed hop by hop and scaled to a total of 1.
WITH RECURSIVE comments AS (
    SELECT name, arg_max({'author': author, 'parent_id': parent_id}, retrieved_on) AS v FROM forum_comments GROUP BY name
),
submissions AS (
    SELECT name, arg_max({'author': author}, retrieved_on) AS v FROM forum_submissions GROUP BY name
),
targets AS (
    SELECT name, v.author AS author FROM comments WHERE starts_with(name, 't1_')
    UNION ALL SELECT name, v.author FROM submissions WHERE starts_with(name, 't3_')
),
links AS (
    SELECT c.v.author AS a, t.author AS b, count(*) AS w
    FROM comments c JOIN targets t ON t.name = c.v.parent_id
    WHERE c.v.author <> '[deleted]' AND t.author <> '[deleted]' AND c.v.author <> t.author
    GROUP BY ALL
),
shares AS (SELECT a, b, 0.85::DOUBLE * w / sum(w) OVER (PARTITION BY a) AS s FROM links),
passed(hop, author, p) AS (
    SELECT 0, author, 1::DOUBLE FROM (SELECT a AS author FROM links UNION SELECT b FROM links)
    UNION ALL
    SELECT any_value(hop) + 1, b, sum(p * s) FROM passed JOIN shares ON a = author WHERE hop < 150 GROUP BY b
),
received AS (SELECT b, sum(w)::BIGINT AS replies FROM links GROUP BY b)
SELECT author, coalesce(any_value(replies), 0) AS replies, sum(p) / sum(sum(p)) OVER () AS influence
FROM passed LEFT JOIN received ON b = author GROUP BY author
