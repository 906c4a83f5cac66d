-- Export order names used with two or more channels or emails.
WITH lines AS (SELECT DISTINCT ON (batch_id, line_no) * FROM export_lines)
SELECT order_name,
       CAST(count(DISTINCT sales_channel) AS BIGINT) AS channels,
       CAST(count(DISTINCT email) AS BIGINT) AS emails,
       CAST(count(DISTINCT batch_id) AS BIGINT) AS batches,
       CAST(count(*) AS BIGINT) AS lines
FROM lines
WHERE order_name IS NOT NULL
GROUP BY order_name
HAVING count(DISTINCT sales_channel) >= 2 OR count(DISTINCT email) >= 2
