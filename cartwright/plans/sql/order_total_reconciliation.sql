-- Each order's subtotal against its lines, and its total against its own header amounts.
WITH per_order AS (
    SELECT order_id, count(*) AS line_count, sum(quantity * unit_price) AS lines_subtotal
    FROM shop_order_items WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT CAST(o.order_id AS BIGINT) AS order_id, o.shopify_order_name,
       CAST(coalesce(p.line_count, 0) AS BIGINT) AS line_count,
       CAST(p.lines_subtotal AS DECIMAL(22,2)) AS lines_subtotal,
       coalesce(p.lines_subtotal = o.subtotal, false) AS subtotal_matches,
       coalesce(o.total_price = o.subtotal + o.tax_amount + o.shipping_fee - o.total_discount, false) AS total_matches
FROM shop_orders o LEFT JOIN per_order p ON p.order_id = o.order_id
