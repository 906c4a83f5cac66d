-- NULL cells among the columns the store requires.
SELECT 'shop_channels' AS table_name, 'channel_name' AS column_name, CAST(channel_id AS BIGINT) AS row_id FROM shop_channels WHERE channel_name IS NULL
UNION ALL SELECT 'shop_customers', 'email', customer_id FROM shop_customers WHERE email IS NULL
UNION ALL SELECT 'shop_addresses', 'address1', address_id FROM shop_addresses WHERE address1 IS NULL
UNION ALL SELECT 'shop_addresses', 'city', address_id FROM shop_addresses WHERE city IS NULL
UNION ALL SELECT 'shop_addresses', 'country_code', address_id FROM shop_addresses WHERE country_code IS NULL
UNION ALL SELECT 'shop_products', 'sku', product_id FROM shop_products WHERE sku IS NULL
UNION ALL SELECT 'shop_products', 'title', product_id FROM shop_products WHERE title IS NULL
UNION ALL SELECT 'shop_products', 'unit_price', product_id FROM shop_products WHERE unit_price IS NULL
UNION ALL SELECT 'shop_orders', 'shopify_order_name', order_id FROM shop_orders WHERE shopify_order_name IS NULL
UNION ALL SELECT 'shop_orders', 'order_date', order_id FROM shop_orders WHERE order_date IS NULL
UNION ALL SELECT 'shop_orders', 'financial_status', order_id FROM shop_orders WHERE financial_status IS NULL
UNION ALL SELECT 'shop_orders', 'fulfillment_status', order_id FROM shop_orders WHERE fulfillment_status IS NULL
UNION ALL SELECT 'shop_orders', 'subtotal', order_id FROM shop_orders WHERE subtotal IS NULL
UNION ALL SELECT 'shop_orders', 'tax_amount', order_id FROM shop_orders WHERE tax_amount IS NULL
UNION ALL SELECT 'shop_orders', 'shipping_fee', order_id FROM shop_orders WHERE shipping_fee IS NULL
UNION ALL SELECT 'shop_orders', 'total_discount', order_id FROM shop_orders WHERE total_discount IS NULL
UNION ALL SELECT 'shop_orders', 'total_price', order_id FROM shop_orders WHERE total_price IS NULL
UNION ALL SELECT 'shop_order_items', 'quantity', order_item_id FROM shop_order_items WHERE quantity IS NULL
UNION ALL SELECT 'shop_order_items', 'unit_price', order_item_id FROM shop_order_items WHERE unit_price IS NULL
