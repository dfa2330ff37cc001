-- Line texts stored more than once.
SELECT line, count(*) AS copies, min(line_no) AS first_line_no, count(DISTINCT dump) AS dumps
FROM dump_lines GROUP BY line HAVING count(*) >= 2
