-- Paid revenue per channel and UTC month, with growth on that channel's previous paid month.
WITH monthly AS (
    SELECT ch.channel_name,
           strftime(o.order_date AT TIME ZONE 'UTC', '%Y-%m') AS month,
           count(o.order_id) AS total_orders,
           sum(o.total_price) AS monthly_revenue
    FROM shop_orders o
    JOIN shop_channels ch ON ch.channel_id = o.channel_id
    WHERE o.financial_status = 'paid'
    GROUP BY 1, 2
), with_prev AS (
    SELECT *, lag(monthly_revenue) OVER w AS prev,
           CAST((monthly_revenue - lag(monthly_revenue) OVER w) * 100 AS HUGEINT) AS a,
           CAST(lag(monthly_revenue) OVER w * 100 AS HUGEINT) AS b
    FROM monthly
    WINDOW w AS (PARTITION BY channel_name ORDER BY month)
)
SELECT channel_name, month,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(monthly_revenue AS DECIMAL(20,2)) AS monthly_revenue,
       CAST(prev AS DECIMAL(20,2)) AS previous_month_revenue,
       CASE WHEN b IS NULL OR b = 0 THEN NULL
            ELSE CAST(CAST(sign(a) * sign(b) * ((2 * abs(a) * 10000 + abs(b)) // (2 * abs(b))) AS DECIMAL(38,0))
                      * 0.01 AS DECIMAL(20,2)) END AS mom_growth_percentage
FROM with_prev
ORDER BY channel_name, month
