-- One typed row per (batch_id, line_no) with the columns whose value cannot be stored.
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
)
SELECT batch_id, CAST(line_no AS BIGINT) AS line_no, order_name, email, first_name, last_name, phone, address1, address2, city, province_code, country_code, zip, t_created_at AS created_at, financial_status, fulfillment_status, t_subtotal AS subtotal, t_tax AS tax, t_shipping AS shipping, t_discount AS discount, t_total AS total, t_line_quantity AS line_quantity, t_line_price AS line_price, t_line_discount AS line_discount, line_sku, line_title, line_variant, sales_channel,
       list_filter([CASE WHEN length(rtrim(order_name, ' ')) > 50 THEN 'order_name' END, CASE WHEN length(rtrim(email, ' ')) > 255 THEN 'email' END, CASE WHEN length(rtrim(first_name, ' ')) > 100 THEN 'first_name' END, CASE WHEN length(rtrim(last_name, ' ')) > 100 THEN 'last_name' END, CASE WHEN length(rtrim(phone, ' ')) > 50 THEN 'phone' END, CASE WHEN length(rtrim(address1, ' ')) > 255 THEN 'address1' END, CASE WHEN length(rtrim(address2, ' ')) > 255 THEN 'address2' END, CASE WHEN length(rtrim(city, ' ')) > 100 THEN 'city' END, CASE WHEN length(rtrim(province_code, ' ')) > 10 THEN 'province_code' END, CASE WHEN length(rtrim(country_code, ' ')) > 10 THEN 'country_code' END, CASE WHEN length(rtrim(zip, ' ')) > 20 THEN 'zip' END, CASE WHEN created_at IS NOT NULL AND t_created_at IS NULL THEN 'created_at' END, CASE WHEN length(rtrim(financial_status, ' ')) > 50 THEN 'financial_status' END, CASE WHEN length(rtrim(fulfillment_status, ' ')) > 50 THEN 'fulfillment_status' END, CASE WHEN subtotal IS NOT NULL AND t_subtotal IS NULL THEN 'subtotal' END, CASE WHEN tax IS NOT NULL AND t_tax IS NULL THEN 'tax' END, CASE WHEN shipping IS NOT NULL AND t_shipping IS NULL THEN 'shipping' END, CASE WHEN discount IS NOT NULL AND t_discount IS NULL THEN 'discount' END, CASE WHEN total IS NOT NULL AND t_total IS NULL THEN 'total' END, CASE WHEN line_quantity IS NOT NULL AND t_line_quantity IS NULL THEN 'line_quantity' END, CASE WHEN line_price IS NOT NULL AND t_line_price IS NULL THEN 'line_price' END, CASE WHEN line_discount IS NOT NULL AND t_line_discount IS NULL THEN 'line_discount' END, CASE WHEN length(rtrim(line_sku, ' ')) > 100 THEN 'line_sku' END, CASE WHEN length(rtrim(line_title, ' ')) > 255 THEN 'line_title' END, CASE WHEN length(rtrim(line_variant, ' ')) > 100 THEN 'line_variant' END, CASE WHEN length(rtrim(sales_channel, ' ')) > 50 THEN 'sales_channel' END], lambda x: x IS NOT NULL) AS bad_columns
FROM typed
