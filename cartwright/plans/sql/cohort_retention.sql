-- Customers of each first-purchase month who buy again in later months.
WITH paid AS (
    SELECT customer_id, total_price, date_trunc('month', order_date AT TIME ZONE 'UTC') AS month
    FROM shop_orders
    WHERE financial_status = 'paid' AND customer_id IN (SELECT customer_id FROM shop_customers)
), cohorts AS (
    SELECT customer_id, min(month) AS cohort FROM paid GROUP BY customer_id
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort
), active AS (
    SELECT cohort, month, count(DISTINCT customer_id) AS active_customers, sum(total_price) AS revenue
    FROM paid JOIN cohorts USING (customer_id)
    GROUP BY cohort, month
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       datediff('month', cohort, month)::INTEGER AS months_since,
       cohort_size,
       active_customers,
       revenue::DECIMAL(20, 2) AS revenue,
       (((20000 * active_customers + cohort_size) // (2 * cohort_size)) / 100)::DECIMAL(5, 2) AS retention_percentage
FROM active JOIN sizes USING (cohort)
