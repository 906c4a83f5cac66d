-- Non-NULL references whose parent row does not exist.
SELECT 'shop_addresses' AS table_name, 'customer_id' AS column_name, CAST(a.address_id AS BIGINT) AS row_id, CAST(a.customer_id AS BIGINT) AS missing_id
FROM shop_addresses a WHERE a.customer_id IS NOT NULL AND a.customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'shop_orders', 'customer_id', o.order_id, o.customer_id
FROM shop_orders o WHERE o.customer_id IS NOT NULL AND o.customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'shop_orders', 'channel_id', o.order_id, o.channel_id
FROM shop_orders o WHERE o.channel_id IS NOT NULL AND o.channel_id NOT IN (SELECT channel_id FROM shop_channels WHERE channel_id IS NOT NULL)
UNION ALL SELECT 'shop_order_items', 'order_id', i.order_item_id, i.order_id
FROM shop_order_items i WHERE i.order_id IS NOT NULL AND i.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'shop_order_items', 'product_id', i.order_item_id, i.product_id
FROM shop_order_items i WHERE i.product_id IS NOT NULL AND i.product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
