-- Orders whose lines in one file disagree on fields that should repeat on every line.
WITH lines AS (SELECT DISTINCT ON (batch_id, line_no) * FROM export_lines WHERE order_name IS NOT NULL),
per_order AS (
    SELECT batch_id, order_name,
           list_filter([
               CASE WHEN count(DISTINCT email) > 1 OR (count(email) > 0 AND count(email) < count(*)) THEN 'email' END,
               CASE WHEN count(DISTINCT first_name) > 1 OR (count(first_name) > 0 AND count(first_name) < count(*)) THEN 'first_name' END,
               CASE WHEN count(DISTINCT last_name) > 1 OR (count(last_name) > 0 AND count(last_name) < count(*)) THEN 'last_name' END,
               CASE WHEN count(DISTINCT phone) > 1 OR (count(phone) > 0 AND count(phone) < count(*)) THEN 'phone' END,
               CASE WHEN count(DISTINCT address1) > 1 OR (count(address1) > 0 AND count(address1) < count(*)) THEN 'address1' END,
               CASE WHEN count(DISTINCT address2) > 1 OR (count(address2) > 0 AND count(address2) < count(*)) THEN 'address2' END,
               CASE WHEN count(DISTINCT city) > 1 OR (count(city) > 0 AND count(city) < count(*)) THEN 'city' END,
               CASE WHEN count(DISTINCT province_code) > 1 OR (count(province_code) > 0 AND count(province_code) < count(*)) THEN 'province_code' END,
               CASE WHEN count(DISTINCT country_code) > 1 OR (count(country_code) > 0 AND count(country_code) < count(*)) THEN 'country_code' END,
               CASE WHEN count(DISTINCT zip) > 1 OR (count(zip) > 0 AND count(zip) < count(*)) THEN 'zip' END,
               CASE WHEN count(DISTINCT created_at) > 1 OR (count(created_at) > 0 AND count(created_at) < count(*)) THEN 'created_at' END,
               CASE WHEN count(DISTINCT financial_status) > 1 OR (count(financial_status) > 0 AND count(financial_status) < count(*)) THEN 'financial_status' END,
               CASE WHEN count(DISTINCT fulfillment_status) > 1 OR (count(fulfillment_status) > 0 AND count(fulfillment_status) < count(*)) THEN 'fulfillment_status' END,
               CASE WHEN count(DISTINCT subtotal) > 1 OR (count(subtotal) > 0 AND count(subtotal) < count(*)) THEN 'subtotal' END,
               CASE WHEN count(DISTINCT tax) > 1 OR (count(tax) > 0 AND count(tax) < count(*)) THEN 'tax' END,
               CASE WHEN count(DISTINCT shipping) > 1 OR (count(shipping) > 0 AND count(shipping) < count(*)) THEN 'shipping' END,
               CASE WHEN count(DISTINCT discount) > 1 OR (count(discount) > 0 AND count(discount) < count(*)) THEN 'discount' END,
               CASE WHEN count(DISTINCT total) > 1 OR (count(total) > 0 AND count(total) < count(*)) THEN 'total' END,
               CASE WHEN count(DISTINCT sales_channel) > 1 OR (count(sales_channel) > 0 AND count(sales_channel) < count(*)) THEN 'sales_channel' END
           ], lambda x: x IS NOT NULL) AS columns
    FROM lines
    GROUP BY batch_id, order_name
)
SELECT batch_id, order_name, columns FROM per_order WHERE len(columns) > 0
