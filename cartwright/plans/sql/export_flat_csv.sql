-- The store as the flat 26-column export: one text row per order line.
WITH first_address AS (
    SELECT DISTINCT ON (customer_id) * FROM shop_addresses WHERE customer_id IS NOT NULL
    ORDER BY customer_id, address_id
)
SELECT o.shopify_order_name AS order_name, c.email, c.first_name, c.last_name, c.phone,
       a.address1, a.address2, a.city, a.province_code, a.country_code, a.zip_code AS zip,
       strftime(o.order_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS created_at,
       o.financial_status, o.fulfillment_status,
       CAST(o.subtotal AS VARCHAR) AS subtotal, CAST(o.tax_amount AS VARCHAR) AS tax,
       CAST(o.shipping_fee AS VARCHAR) AS shipping, CAST(o.total_discount AS VARCHAR) AS discount,
       CAST(o.total_price AS VARCHAR) AS total, CAST(i.quantity AS VARCHAR) AS line_quantity,
       CAST(i.unit_price AS VARCHAR) AS line_price, CAST(i.item_discount AS VARCHAR) AS line_discount,
       p.sku AS line_sku, p.title AS line_title, p.variant_title AS line_variant, ch.channel_name AS sales_channel
FROM shop_order_items i
JOIN shop_orders o ON o.order_id = i.order_id
JOIN shop_products p ON p.product_id = i.product_id
JOIN shop_customers c ON c.customer_id = o.customer_id
JOIN first_address a ON a.customer_id = c.customer_id
JOIN shop_channels ch ON ch.channel_id = o.channel_id
