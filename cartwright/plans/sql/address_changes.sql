-- Stored customers whose latest exported address matches none of their stored addresses.
WITH lines AS (SELECT DISTINCT ON (batch_id, line_no) * FROM export_lines),
typed AS (
  SELECT *,
    CASE WHEN abs(CASE WHEN regexp_full_match(subtotal, '\s*-?[0-9]*(\.[0-9]*)?\s*') AND regexp_matches(subtotal, '[0-9]') AND length(ltrim(regexp_extract(subtotal, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0')) <= 9 THEN round(CAST(regexp_extract(subtotal, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 1) || coalesce(nullif(ltrim(regexp_extract(subtotal, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0'), ''), '0') || '.' || left(rpad(regexp_extract(subtotal, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 4), 3, '0'), 3) AS DECIMAL(13,3)), 2) END) < 100000000 THEN CAST(CASE WHEN regexp_full_match(subtotal, '\s*-?[0-9]*(\.[0-9]*)?\s*') AND regexp_matches(subtotal, '[0-9]') AND length(ltrim(regexp_extract(subtotal, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0')) <= 9 THEN round(CAST(regexp_extract(subtotal, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 1) || coalesce(nullif(ltrim(regexp_extract(subtotal, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0'), ''), '0') || '.' || left(rpad(regexp_extract(subtotal, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 4), 3, '0'), 3) AS DECIMAL(13,3)), 2) END AS DECIMAL(10,2)) END AS t_subtotal,
    CASE WHEN abs(CASE WHEN regexp_full_match(tax, '\s*-?[0-9]*(\.[0-9]*)?\s*') AND regexp_matches(tax, '[0-9]') AND length(ltrim(regexp_extract(tax, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0')) <= 9 THEN round(CAST(regexp_extract(tax, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 1) || coalesce(nullif(ltrim(regexp_extract(tax, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0'), ''), '0') || '.' || left(rpad(regexp_extract(tax, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 4), 3, '0'), 3) AS DECIMAL(13,3)), 2) END) < 100000000 THEN CAST(CASE WHEN regexp_full_match(tax, '\s*-?[0-9]*(\.[0-9]*)?\s*') AND regexp_matches(tax, '[0-9]') AND length(ltrim(regexp_extract(tax, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0')) <= 9 THEN round(CAST(regexp_extract(tax, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 1) || coalesce(nullif(ltrim(regexp_extract(tax, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0'), ''), '0') || '.' || left(rpad(regexp_extract(tax, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 4), 3, '0'), 3) AS DECIMAL(13,3)), 2) END AS DECIMAL(10,2)) END AS t_tax,
    CASE WHEN abs(CASE WHEN regexp_full_match(shipping, '\s*-?[0-9]*(\.[0-9]*)?\s*') AND regexp_matches(shipping, '[0-9]') AND length(ltrim(regexp_extract(shipping, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0')) <= 9 THEN round(CAST(regexp_extract(shipping, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 1) || coalesce(nullif(ltrim(regexp_extract(shipping, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0'), ''), '0') || '.' || left(rpad(regexp_extract(shipping, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 4), 3, '0'), 3) AS DECIMAL(13,3)), 2) END) < 100000000 THEN CAST(CASE WHEN regexp_full_match(shipping, '\s*-?[0-9]*(\.[0-9]*)?\s*') AND regexp_matches(shipping, '[0-9]') AND length(ltrim(regexp_extract(shipping, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0')) <= 9 THEN round(CAST(regexp_extract(shipping, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 1) || coalesce(nullif(ltrim(regexp_extract(shipping, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0'), ''), '0') || '.' || left(rpad(regexp_extract(shipping, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 4), 3, '0'), 3) AS DECIMAL(13,3)), 2) END AS DECIMAL(10,2)) END AS t_shipping,
    CASE WHEN abs(CASE WHEN regexp_full_match(discount, '\s*-?[0-9]*(\.[0-9]*)?\s*') AND regexp_matches(discount, '[0-9]') AND length(ltrim(regexp_extract(discount, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0')) <= 9 THEN round(CAST(regexp_extract(discount, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 1) || coalesce(nullif(ltrim(regexp_extract(discount, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0'), ''), '0') || '.' || left(rpad(regexp_extract(discount, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 4), 3, '0'), 3) AS DECIMAL(13,3)), 2) END) < 100000000 THEN CAST(CASE WHEN regexp_full_match(discount, '\s*-?[0-9]*(\.[0-9]*)?\s*') AND regexp_matches(discount, '[0-9]') AND length(ltrim(regexp_extract(discount, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0')) <= 9 THEN round(CAST(regexp_extract(discount, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 1) || coalesce(nullif(ltrim(regexp_extract(discount, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0'), ''), '0') || '.' || left(rpad(regexp_extract(discount, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 4), 3, '0'), 3) AS DECIMAL(13,3)), 2) END AS DECIMAL(10,2)) END AS t_discount,
    CASE WHEN abs(CASE WHEN regexp_full_match(total, '\s*-?[0-9]*(\.[0-9]*)?\s*') AND regexp_matches(total, '[0-9]') AND length(ltrim(regexp_extract(total, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0')) <= 9 THEN round(CAST(regexp_extract(total, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 1) || coalesce(nullif(ltrim(regexp_extract(total, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0'), ''), '0') || '.' || left(rpad(regexp_extract(total, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 4), 3, '0'), 3) AS DECIMAL(13,3)), 2) END) < 100000000 THEN CAST(CASE WHEN regexp_full_match(total, '\s*-?[0-9]*(\.[0-9]*)?\s*') AND regexp_matches(total, '[0-9]') AND length(ltrim(regexp_extract(total, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0')) <= 9 THEN round(CAST(regexp_extract(total, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 1) || coalesce(nullif(ltrim(regexp_extract(total, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0'), ''), '0') || '.' || left(rpad(regexp_extract(total, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 4), 3, '0'), 3) AS DECIMAL(13,3)), 2) END AS DECIMAL(10,2)) END AS t_total,
    CASE WHEN abs(CASE WHEN regexp_full_match(line_price, '\s*-?[0-9]*(\.[0-9]*)?\s*') AND regexp_matches(line_price, '[0-9]') AND length(ltrim(regexp_extract(line_price, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0')) <= 9 THEN round(CAST(regexp_extract(line_price, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 1) || coalesce(nullif(ltrim(regexp_extract(line_price, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0'), ''), '0') || '.' || left(rpad(regexp_extract(line_price, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 4), 3, '0'), 3) AS DECIMAL(13,3)), 2) END) < 100000000 THEN CAST(CASE WHEN regexp_full_match(line_price, '\s*-?[0-9]*(\.[0-9]*)?\s*') AND regexp_matches(line_price, '[0-9]') AND length(ltrim(regexp_extract(line_price, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0')) <= 9 THEN round(CAST(regexp_extract(line_price, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 1) || coalesce(nullif(ltrim(regexp_extract(line_price, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0'), ''), '0') || '.' || left(rpad(regexp_extract(line_price, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 4), 3, '0'), 3) AS DECIMAL(13,3)), 2) END AS DECIMAL(10,2)) END AS t_line_price,
    CASE WHEN abs(CASE WHEN regexp_full_match(line_discount, '\s*-?[0-9]*(\.[0-9]*)?\s*') AND regexp_matches(line_discount, '[0-9]') AND length(ltrim(regexp_extract(line_discount, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0')) <= 9 THEN round(CAST(regexp_extract(line_discount, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 1) || coalesce(nullif(ltrim(regexp_extract(line_discount, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0'), ''), '0') || '.' || left(rpad(regexp_extract(line_discount, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 4), 3, '0'), 3) AS DECIMAL(13,3)), 2) END) < 100000000 THEN CAST(CASE WHEN regexp_full_match(line_discount, '\s*-?[0-9]*(\.[0-9]*)?\s*') AND regexp_matches(line_discount, '[0-9]') AND length(ltrim(regexp_extract(line_discount, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0')) <= 9 THEN round(CAST(regexp_extract(line_discount, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 1) || coalesce(nullif(ltrim(regexp_extract(line_discount, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 2), '0'), ''), '0') || '.' || left(rpad(regexp_extract(line_discount, '^\s*(-?)([0-9]*)(\.([0-9]*))?\s*$', 4), 3, '0'), 3) AS DECIMAL(13,3)), 2) END AS DECIMAL(10,2)) END AS t_line_discount,
    CASE WHEN regexp_full_match(line_quantity, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(line_quantity, ' 	

') AS INTEGER) END AS t_line_quantity,
    CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END AS t_created_at
  FROM lines
),
violations AS (
    SELECT batch_id, line_no, 'order_name' AS column_name, 'length' AS rule FROM typed WHERE length(rtrim(order_name, ' ')) > 50
    UNION ALL
    SELECT batch_id, line_no, 'email' AS column_name, 'length' AS rule FROM typed WHERE length(rtrim(email, ' ')) > 255
    UNION ALL
    SELECT batch_id, line_no, 'first_name' AS column_name, 'length' AS rule FROM typed WHERE length(rtrim(first_name, ' ')) > 100
    UNION ALL
    SELECT batch_id, line_no, 'last_name' AS column_name, 'length' AS rule FROM typed WHERE length(rtrim(last_name, ' ')) > 100
    UNION ALL
    SELECT batch_id, line_no, 'phone' AS column_name, 'length' AS rule FROM typed WHERE length(rtrim(phone, ' ')) > 50
    UNION ALL
    SELECT batch_id, line_no, 'address1' AS column_name, 'length' AS rule FROM typed WHERE length(rtrim(address1, ' ')) > 255
    UNION ALL
    SELECT batch_id, line_no, 'address2' AS column_name, 'length' AS rule FROM typed WHERE length(rtrim(address2, ' ')) > 255
    UNION ALL
    SELECT batch_id, line_no, 'city' AS column_name, 'length' AS rule FROM typed WHERE length(rtrim(city, ' ')) > 100
    UNION ALL
    SELECT batch_id, line_no, 'province_code' AS column_name, 'length' AS rule FROM typed WHERE length(rtrim(province_code, ' ')) > 10
    UNION ALL
    SELECT batch_id, line_no, 'country_code' AS column_name, 'length' AS rule FROM typed WHERE length(rtrim(country_code, ' ')) > 10
    UNION ALL
    SELECT batch_id, line_no, 'zip' AS column_name, 'length' AS rule FROM typed WHERE length(rtrim(zip, ' ')) > 20
    UNION ALL
    SELECT batch_id, line_no, 'created_at', 'type' FROM typed WHERE created_at IS NOT NULL AND t_created_at IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'financial_status' AS column_name, 'length' AS rule FROM typed WHERE length(rtrim(financial_status, ' ')) > 50
    UNION ALL
    SELECT batch_id, line_no, 'fulfillment_status' AS column_name, 'length' AS rule FROM typed WHERE length(rtrim(fulfillment_status, ' ')) > 50
    UNION ALL
    SELECT batch_id, line_no, 'subtotal', 'type' FROM typed WHERE subtotal IS NOT NULL AND t_subtotal IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'tax', 'type' FROM typed WHERE tax IS NOT NULL AND t_tax IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'shipping', 'type' FROM typed WHERE shipping IS NOT NULL AND t_shipping IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'discount', 'type' FROM typed WHERE discount IS NOT NULL AND t_discount IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'total', 'type' FROM typed WHERE total IS NOT NULL AND t_total IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'line_quantity', 'type' FROM typed WHERE line_quantity IS NOT NULL AND t_line_quantity IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'line_price', 'type' FROM typed WHERE line_price IS NOT NULL AND t_line_price IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'line_discount', 'type' FROM typed WHERE line_discount IS NOT NULL AND t_line_discount IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'line_sku' AS column_name, 'length' AS rule FROM typed WHERE length(rtrim(line_sku, ' ')) > 100
    UNION ALL
    SELECT batch_id, line_no, 'line_title' AS column_name, 'length' AS rule FROM typed WHERE length(rtrim(line_title, ' ')) > 255
    UNION ALL
    SELECT batch_id, line_no, 'line_variant' AS column_name, 'length' AS rule FROM typed WHERE length(rtrim(line_variant, ' ')) > 100
    UNION ALL
    SELECT batch_id, line_no, 'sales_channel' AS column_name, 'length' AS rule FROM typed WHERE length(rtrim(sales_channel, ' ')) > 50
    UNION ALL
    SELECT batch_id, line_no, 'order_name', 'not_null' FROM typed WHERE order_name IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'email', 'not_null' FROM typed WHERE email IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'address1', 'not_null' FROM typed WHERE address1 IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'city', 'not_null' FROM typed WHERE city IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'country_code', 'not_null' FROM typed WHERE country_code IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'created_at', 'not_null' FROM typed WHERE created_at IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'financial_status', 'not_null' FROM typed WHERE financial_status IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'fulfillment_status', 'not_null' FROM typed WHERE fulfillment_status IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'subtotal', 'not_null' FROM typed WHERE subtotal IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'tax', 'not_null' FROM typed WHERE tax IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'shipping', 'not_null' FROM typed WHERE shipping IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'discount', 'not_null' FROM typed WHERE discount IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'total', 'not_null' FROM typed WHERE total IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'line_quantity', 'not_null' FROM typed WHERE line_quantity IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'line_price', 'not_null' FROM typed WHERE line_price IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'line_sku', 'not_null' FROM typed WHERE line_sku IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'line_title', 'not_null' FROM typed WHERE line_title IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'sales_channel', 'not_null' FROM typed WHERE sales_channel IS NULL
    UNION ALL
    SELECT batch_id, line_no, 'subtotal', 'range' FROM typed WHERE t_subtotal < 0
    UNION ALL
    SELECT batch_id, line_no, 'tax', 'range' FROM typed WHERE t_tax < 0
    UNION ALL
    SELECT batch_id, line_no, 'shipping', 'range' FROM typed WHERE t_shipping < 0
    UNION ALL
    SELECT batch_id, line_no, 'discount', 'range' FROM typed WHERE t_discount < 0
    UNION ALL
    SELECT batch_id, line_no, 'total', 'range' FROM typed WHERE t_total < 0
    UNION ALL
    SELECT batch_id, line_no, 'line_price', 'range' FROM typed WHERE t_line_price < 0
    UNION ALL
    SELECT batch_id, line_no, 'line_discount', 'range' FROM typed WHERE t_line_discount < 0
    UNION ALL
    SELECT batch_id, line_no, 'line_quantity', 'range' FROM typed WHERE t_line_quantity <= 0
),
rejected AS (SELECT DISTINCT batch_id FROM violations),
acc AS (SELECT batch_id, line_no, order_name, email, first_name, last_name, phone, address1, address2, city, province_code, country_code, zip, t_created_at AS created_at, financial_status, fulfillment_status, t_subtotal AS subtotal, t_tax AS tax, t_shipping AS shipping, t_discount AS discount, t_total AS total, t_line_quantity AS line_quantity, t_line_price AS line_price, t_line_discount AS line_discount, line_sku, line_title, line_variant, sales_channel FROM typed WHERE batch_id NOT IN (SELECT batch_id FROM rejected))
SELECT c.email, CAST(c.customer_id AS BIGINT) AS customer_id, l.address1, l.address2, l.city, l.province_code,
       l.country_code, l.zip AS zip_code, l.batch_id,
       CAST((SELECT count(*) FROM shop_addresses a WHERE a.customer_id = c.customer_id) AS BIGINT) AS stored_addresses
FROM shop_customers c
JOIN (SELECT DISTINCT ON (email) email, batch_id, address1, address2, city, province_code, country_code, zip
      FROM acc ORDER BY email, batch_id DESC, created_at DESC, line_no) l ON l.email = c.email
WHERE NOT EXISTS (
    SELECT 1 FROM shop_addresses a
    WHERE a.customer_id = c.customer_id
      AND a.address1 IS NOT DISTINCT FROM l.address1 AND a.address2 IS NOT DISTINCT FROM l.address2
      AND a.city IS NOT DISTINCT FROM l.city AND a.province_code IS NOT DISTINCT FROM l.province_code
      AND a.country_code IS NOT DISTINCT FROM l.country_code AND a.zip_code IS NOT DISTINCT FROM l.zip)
