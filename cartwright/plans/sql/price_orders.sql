-- Orders priced from their lines, and the stored amounts that are missing or other numbers.
WITH lines AS (SELECT order_id, sum(quantity * unit_price) AS s FROM shop_order_items GROUP BY order_id),
priced AS (
    SELECT o.*, s, round(s * 0.08, 2) AS t, CASE WHEN s > 100 THEN 0 WHEN s <= 100 THEN 10 END AS f,
           CASE WHEN s > 150 THEN 5 WHEN s <= 150 THEN 0 END AS d
    FROM shop_orders o LEFT JOIN lines USING (order_id))
SELECT order_id, shopify_order_name, CAST(s AS DECIMAL(22, 2)) AS subtotal, CAST(t AS DECIMAL(22, 2)) AS tax_amount,
       CAST(f AS DECIMAL(10, 2)) AS shipping_fee, CAST(d AS DECIMAL(10, 2)) AS total_discount,
       CAST(s + t + f - d AS DECIMAL(22, 2)) AS total_price,
       CASE WHEN s IS NOT NULL THEN list_filter([
           CASE WHEN subtotal IS DISTINCT FROM s THEN 'subtotal' END, CASE WHEN tax_amount IS DISTINCT FROM t THEN 'tax_amount' END,
           CASE WHEN shipping_fee IS DISTINCT FROM f THEN 'shipping_fee' END,
           CASE WHEN total_discount IS DISTINCT FROM d THEN 'total_discount' END,
           CASE WHEN total_price IS DISTINCT FROM s + t + f - d THEN 'total_price' END], lambda x: x IS NOT NULL) END AS differing
FROM priced
