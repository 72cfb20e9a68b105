WITH s AS (
  SELECT customer_id, first_name, last_name, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS em,
         (first_name IS NULL OR first_name = '' OR last_name IS NULL OR last_name = '' OR email IS NULL OR email = '') AS missing
  FROM customers
), v AS (SELECT *, (NOT missing AND NOT contains(em, '@')) AS invalid FROM s),
f AS (SELECT em, min(customer_id) AS first_id FROM v WHERE NOT missing AND NOT invalid GROUP BY em)
SELECT v.customer_id,
       CASE WHEN missing THEN 'MISSING_FIELDS' WHEN invalid THEN 'INVALID_EMAIL'
            WHEN v.customer_id <> f.first_id THEN 'DUPLICATE_EMAIL' ELSE 'OK' END AS status,
       CASE WHEN NOT missing AND NOT invalid AND v.customer_id = f.first_id THEN v.em END AS email,
       CASE WHEN NOT missing AND NOT invalid AND v.customer_id = f.first_id THEN regexp_replace(first_name, '^\s+|\s+$', '', 'g') END AS first_name,
       CASE WHEN NOT missing AND NOT invalid AND v.customer_id = f.first_id THEN regexp_replace(last_name, '^\s+|\s+$', '', 'g') END AS last_name
FROM v LEFT JOIN f USING (em)
