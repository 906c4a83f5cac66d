-- Addresses left after deleting customers without orders, with their addresses.
SELECT CAST(a.address_id AS BIGINT) AS address_id, CAST(a.customer_id AS BIGINT) AS customer_id
FROM shop_addresses a
WHERE a.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = a.customer_id)
   OR EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = a.customer_id)
