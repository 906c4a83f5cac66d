-- Emails that differ only by letter case or surrounding white space.
WITH raw AS (
    SELECT email, max(stored) AS stored FROM (
        SELECT email, 1 AS stored FROM shop_customers WHERE email IS NOT NULL
        UNION ALL SELECT email, 0 FROM export_lines WHERE email IS NOT NULL
    ) GROUP BY email
)
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS normalized_email,
       CAST(count(*) AS BIGINT) AS variants, CAST(sum(stored) AS BIGINT) AS stored_variants
FROM raw
GROUP BY 1
HAVING count(*) >= 2
