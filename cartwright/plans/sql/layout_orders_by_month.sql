-- Every stored order with its UTC order month.
SELECT CAST(order_id AS BIGINT) AS order_id, shopify_order_name, CAST(customer_id AS BIGINT) AS customer_id,
       CAST(channel_id AS BIGINT) AS channel_id, order_date, financial_status, fulfillment_status,
       subtotal, tax_amount, shipping_fee, total_discount, total_price,
       strftime(order_date AT TIME ZONE 'UTC', '%Y-%m') AS order_month
FROM shop_orders
