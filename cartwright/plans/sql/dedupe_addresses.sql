-- One address per customer and six fields (NULLs equal), with the smallest id and the copies.
SELECT CAST(min(address_id) AS BIGINT) AS address_id, CAST(customer_id AS BIGINT) AS customer_id,
       address1, address2, city, province_code, country_code, zip_code,
       CAST(count(*) AS BIGINT) AS copies
FROM shop_addresses
GROUP BY customer_id, address1, address2, city, province_code, country_code, zip_code
