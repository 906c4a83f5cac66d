-- Rows that a store with all rules refuses. Tables are judged in the order of their references;
-- "ok" rows break none of the rules but perhaps uniqueness, so only they can claim a value.
WITH channels AS (
    SELECT *, CASE WHEN length(rtrim(channel_name, ' ')) > 50 THEN ['length'] ELSE [] END
           || CASE WHEN channel_name IS NULL THEN ['not_null'] ELSE [] END AS r
    FROM shop_channels),
channels_refused AS (
    SELECT channel_id AS id, r || CASE WHEN EXISTS (FROM channels o WHERE len(o.r) = 0 AND o.channel_name = t.channel_name
                                                    AND o.channel_id < t.channel_id) THEN ['unique'] ELSE [] END AS rules
    FROM channels t),
customers AS (
    SELECT *, CASE WHEN greatest(length(rtrim(email, ' ')) - 255, length(rtrim(first_name, ' ')) - 100, length(rtrim(last_name, ' ')) - 100,
                                 length(rtrim(phone, ' ')) - 50, length(rtrim(shopify_customer_id, ' ')) - 50) > 0 THEN ['length'] ELSE [] END
           || CASE WHEN email IS NULL THEN ['not_null'] ELSE [] END AS r
    FROM shop_customers),
customer_claims AS (
    SELECT email AS value, 'e' AS kind, min(customer_id) AS first FROM customers WHERE len(r) = 0 GROUP BY ALL
    UNION ALL SELECT shopify_customer_id, 's', min(customer_id) FROM customers WHERE len(r) = 0 GROUP BY ALL),
customers_refused AS (
    SELECT customer_id AS id, r || CASE WHEN e.first < customer_id OR s.first < customer_id THEN ['unique'] ELSE [] END AS rules
    FROM customers LEFT JOIN customer_claims e ON e.kind = 'e' AND e.value = email
    LEFT JOIN customer_claims s ON s.kind = 's' AND s.value = shopify_customer_id),
products AS (
    SELECT *, CASE WHEN greatest(length(rtrim(sku, ' ')) - 100, length(rtrim(title, ' ')) - 255, length(rtrim(variant_title, ' ')) - 100) > 0
                   THEN ['length'] ELSE [] END
           || CASE WHEN sku IS NULL OR title IS NULL OR unit_price IS NULL THEN ['not_null'] ELSE [] END
           || CASE WHEN unit_price < 0 THEN ['range'] ELSE [] END AS r
    FROM shop_products),
products_refused AS (
    SELECT product_id AS id, r || CASE WHEN first < product_id THEN ['unique'] ELSE [] END AS rules
    FROM products LEFT JOIN (SELECT sku, min(product_id) AS first FROM products WHERE len(r) = 0 GROUP BY sku) USING (sku)),
addresses_refused AS (
    SELECT address_id AS id,
           CASE WHEN customer_id NOT IN (SELECT id FROM customers_refused WHERE len(rules) = 0) THEN ['foreign_key'] ELSE [] END
           || CASE WHEN greatest(length(rtrim(address1, ' ')) - 255, length(rtrim(address2, ' ')) - 255, length(rtrim(city, ' ')) - 100,
                                 length(rtrim(province_code, ' ')) - 10, length(rtrim(country_code, ' ')) - 10,
                                 length(rtrim(zip_code, ' ')) - 20) > 0 THEN ['length'] ELSE [] END
           || CASE WHEN address1 IS NULL OR city IS NULL OR country_code IS NULL THEN ['not_null'] ELSE [] END AS rules
    FROM shop_addresses),
orders AS (
    SELECT *, CASE WHEN customer_id NOT IN (SELECT id FROM customers_refused WHERE len(rules) = 0)
                     OR channel_id NOT IN (SELECT id FROM channels_refused WHERE len(rules) = 0) THEN ['foreign_key'] ELSE [] END
           || CASE WHEN greatest(length(rtrim(shopify_order_name, ' ')), length(rtrim(financial_status, ' ')),
                                 length(rtrim(fulfillment_status, ' '))) > 50 THEN ['length'] ELSE [] END
           || CASE WHEN shopify_order_name IS NULL OR order_date IS NULL OR financial_status IS NULL OR fulfillment_status IS NULL
                     OR subtotal IS NULL OR tax_amount IS NULL OR shipping_fee IS NULL OR total_discount IS NULL
                     OR total_price IS NULL THEN ['not_null'] ELSE [] END
           || CASE WHEN least(subtotal, tax_amount, shipping_fee, total_discount, total_price) < 0 THEN ['range'] ELSE [] END AS r
    FROM shop_orders),
orders_refused AS (
    SELECT order_id AS id, r || CASE WHEN first < order_id THEN ['unique'] ELSE [] END AS rules
    FROM orders LEFT JOIN (SELECT shopify_order_name, min(order_id) AS first FROM orders WHERE len(r) = 0 GROUP BY ALL)
    USING (shopify_order_name)),
items_refused AS (
    SELECT order_item_id AS id,
           CASE WHEN order_id NOT IN (SELECT id FROM orders_refused WHERE len(rules) = 0)
                  OR product_id NOT IN (SELECT id FROM products_refused WHERE len(rules) = 0) THEN ['foreign_key'] ELSE [] END
           || CASE WHEN quantity IS NULL OR unit_price IS NULL THEN ['not_null'] ELSE [] END
           || CASE WHEN quantity <= 0 OR least(unit_price, item_discount) < 0 THEN ['range'] ELSE [] END AS rules
    FROM shop_order_items)
SELECT 'shop_channels' AS table_name, id AS row_id, rules FROM channels_refused WHERE len(rules) > 0
UNION ALL SELECT 'shop_customers', id, rules FROM customers_refused WHERE len(rules) > 0
UNION ALL SELECT 'shop_products', id, rules FROM products_refused WHERE len(rules) > 0
UNION ALL SELECT 'shop_addresses', id, rules FROM addresses_refused WHERE len(rules) > 0
UNION ALL SELECT 'shop_orders', id, rules FROM orders_refused WHERE len(rules) > 0
UNION ALL SELECT 'shop_order_items', id, rules FROM items_refused WHERE len(rules) > 0
