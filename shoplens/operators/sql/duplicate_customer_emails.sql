SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email,
       count(*)::BIGINT AS customer_count,
       min(customer_id) AS first_customer_id,
       list_sort(list(customer_id)) AS customer_ids
FROM customers
GROUP BY 1
HAVING count(*) >= 2
