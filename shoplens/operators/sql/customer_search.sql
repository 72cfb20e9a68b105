-- Search text 'nee', compared without case and accents.
SELECT customer_id, first_name || ' ' || last_name AS name, email
FROM customers
WHERE strip_accents(lower(first_name)) LIKE '%nee%'
   OR strip_accents(lower(last_name)) LIKE '%nee%'
   OR strip_accents(lower(email)) LIKE '%nee%'
ORDER BY customer_id
LIMIT 10
