-- Values held by two or more rows in the primary and unique key columns.
WITH keys AS (
    SELECT 'shop_channels' AS table_name, 'channel_id' AS column_name, CAST(channel_id AS VARCHAR) AS key_value FROM shop_channels
    UNION ALL SELECT 'shop_channels', 'channel_name', channel_name FROM shop_channels
    UNION ALL SELECT 'shop_customers', 'customer_id', CAST(customer_id AS VARCHAR) FROM shop_customers
    UNION ALL SELECT 'shop_customers', 'email', email FROM shop_customers
    UNION ALL SELECT 'shop_customers', 'shopify_customer_id', shopify_customer_id FROM shop_customers
    UNION ALL SELECT 'shop_addresses', 'address_id', CAST(address_id AS VARCHAR) FROM shop_addresses
    UNION ALL SELECT 'shop_products', 'product_id', CAST(product_id AS VARCHAR) FROM shop_products
    UNION ALL SELECT 'shop_products', 'sku', sku FROM shop_products
    UNION ALL SELECT 'shop_orders', 'order_id', CAST(order_id AS VARCHAR) FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'shopify_order_name', shopify_order_name FROM shop_orders
    UNION ALL SELECT 'shop_order_items', 'order_item_id', CAST(order_item_id AS VARCHAR) FROM shop_order_items
)
SELECT table_name, column_name, key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM keys
WHERE key_value IS NOT NULL
GROUP BY table_name, column_name, key_value
HAVING count(*) > 1
