-- Sums per customer id are ranked once, then each tenth is summed up.
WITH spend AS (
    SELECT sum(total_price) AS spent, customer_id FROM shop_orders
    WHERE financial_status = 'paid' AND customer_id IN (SELECT customer_id FROM shop_customers) GROUP BY customer_id
), tenths AS (
    SELECT spent, ntile(10) OVER (ORDER BY spent DESC, customer_id) AS tenth FROM spend
)
SELECT tenth::INTEGER AS clv_decile, count(*) AS customers, sum(spent)::DECIMAL(30,2) AS total_spent,
       min(spent)::DECIMAL(20,2) AS min_spent, max(spent)::DECIMAL(20,2) AS max_spent
FROM tenths GROUP BY tenth ORDER BY tenth
