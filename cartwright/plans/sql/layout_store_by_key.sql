-- Rows, NULLs, distinct values and rows of the most frequent value of each key.
WITH keys AS (
    SELECT 'shop_orders' AS table_name, 'customer_id' AS key_column, CAST(customer_id AS VARCHAR) AS k FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'order_date', CAST(epoch_us(order_date) AS VARCHAR) FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'channel_id', CAST(channel_id AS VARCHAR) FROM shop_orders
    UNION ALL SELECT 'shop_order_items', 'order_id', CAST(order_id AS VARCHAR) FROM shop_order_items
    UNION ALL SELECT 'shop_order_items', 'product_id', CAST(product_id AS VARCHAR) FROM shop_order_items
    UNION ALL SELECT 'shop_products', 'sku', sku FROM shop_products),
counts AS (SELECT table_name, key_column, k, count(*) AS n FROM keys GROUP BY ALL)
SELECT table_name, key_column, CAST(sum(n) AS BIGINT) AS row_count, CAST(coalesce(sum(n) FILTER (k IS NULL), 0) AS BIGINT) AS null_rows,
       count(k) AS distinct_keys, coalesce(max(n) FILTER (k IS NOT NULL), 0) AS largest_key_rows
FROM counts GROUP BY ALL
