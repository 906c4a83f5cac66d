-- Paid revenue as the channel, customer and month reports see it, and what each leaves out.
WITH paid AS (
    SELECT o.*,
           EXISTS (SELECT 1 FROM shop_channels ch WHERE ch.channel_id = o.channel_id) AS has_channel,
           EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id) AS has_customer
    FROM shop_orders o
    WHERE o.financial_status = 'paid'
)
SELECT CAST(count(*) AS BIGINT) AS paid_orders,
       CAST(coalesce(sum(total_price), 0) AS DECIMAL(20,2)) AS paid_revenue,
       CAST(coalesce(sum(total_price) FILTER (WHERE has_channel), 0) AS DECIMAL(20,2)) AS channel_revenue,
       CAST(coalesce(sum(total_price) FILTER (WHERE has_customer), 0) AS DECIMAL(20,2)) AS customer_revenue,
       CAST(coalesce(sum(total_price) FILTER (WHERE order_date IS NOT NULL), 0) AS DECIMAL(20,2)) AS month_revenue,
       CAST(coalesce(sum(total_price) FILTER (WHERE NOT has_channel), 0) AS DECIMAL(20,2)) AS no_channel_revenue,
       CAST(coalesce(sum(total_price) FILTER (WHERE NOT has_customer), 0) AS DECIMAL(20,2)) AS no_customer_revenue
FROM paid
