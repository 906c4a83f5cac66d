-- Export files delivered more than once.
WITH per_line AS (SELECT batch_id, line_no, count(*) AS copies FROM export_lines GROUP BY batch_id, line_no)
SELECT batch_id, CAST(max(copies) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(copies) AS BIGINT) AS rows
FROM per_line GROUP BY batch_id HAVING max(copies) >= 2
