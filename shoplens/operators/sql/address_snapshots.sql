WITH book AS (SELECT a.address_id, a.full_name, a.line1, a.line2, a.city, a.state, a.postal_code, a.country_code
              FROM (SELECT unnest(addresses) AS a FROM customers))
SELECT c.cart_id, s.full_name AS shipping_name, s.line1 AS shipping_line1, s.line2 AS shipping_line2,
       s.city AS shipping_city, s.state AS shipping_state, s.postal_code AS shipping_postal,
       s.country_code AS shipping_country, b.full_name AS billing_name, b.line1 AS billing_line1,
       b.city AS billing_city, b.state AS billing_state, b.postal_code AS billing_postal,
       b.country_code AS billing_country
FROM carts c
LEFT JOIN book s ON s.address_id = c.shipping_address_id
LEFT JOIN book b ON b.address_id = c.billing_address_id
WHERE c.checkout_requested_at IS NOT NULL
