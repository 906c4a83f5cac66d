-- Order lines left after deleting voided orders and their lines.
SELECT CAST(i.order_item_id AS BIGINT) AS order_item_id, CAST(i.order_id AS BIGINT) AS order_id
FROM shop_order_items i
WHERE i.order_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id AND o.financial_status = 'voided')
