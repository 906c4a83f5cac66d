-- Whether deleting each customer, channel and product must be refused.
SELECT 'customer' AS entity, CAST(c.customer_id AS BIGINT) AS row_id,
       EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id) AS blocked
FROM shop_customers c
UNION ALL
SELECT 'channel', ch.channel_id, EXISTS (SELECT 1 FROM shop_orders o WHERE o.channel_id = ch.channel_id)
FROM shop_channels ch
UNION ALL
SELECT 'product', p.product_id, EXISTS (SELECT 1 FROM shop_order_items i WHERE i.product_id = p.product_id)
FROM shop_products p
