-- Negative money values and quantities of 0 or less; NULL passes.
SELECT 'shop_products' AS table_name, 'unit_price' AS column_name, CAST(product_id AS BIGINT) AS row_id FROM shop_products WHERE unit_price < 0
UNION ALL SELECT 'shop_orders', 'subtotal', order_id FROM shop_orders WHERE subtotal < 0
UNION ALL SELECT 'shop_orders', 'tax_amount', order_id FROM shop_orders WHERE tax_amount < 0
UNION ALL SELECT 'shop_orders', 'shipping_fee', order_id FROM shop_orders WHERE shipping_fee < 0
UNION ALL SELECT 'shop_orders', 'total_discount', order_id FROM shop_orders WHERE total_discount < 0
UNION ALL SELECT 'shop_orders', 'total_price', order_id FROM shop_orders WHERE total_price < 0
UNION ALL SELECT 'shop_order_items', 'unit_price', order_item_id FROM shop_order_items WHERE unit_price < 0
UNION ALL SELECT 'shop_order_items', 'item_discount', order_item_id FROM shop_order_items WHERE item_discount < 0
UNION ALL SELECT 'shop_order_items', 'quantity', order_item_id FROM shop_order_items WHERE quantity <= 0
