WITH c AS (SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS em, len(addresses) AS n_addr FROM customers),
req AS (SELECT c.* FROM c WHERE EXISTS (SELECT 1 FROM c c2 WHERE c2.em = c.em AND c2.customer_id < c.customer_id)),
j AS (
  SELECT r.customer_id, r.n_addr,
         EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = r.customer_id) AS has_orders,
         (SELECT count(*) FROM carts k WHERE k.customer_id = r.customer_id) AS n_carts
  FROM req r
)
SELECT customer_id, CASE WHEN has_orders THEN 'RESTRICTED' ELSE 'DELETED' END AS outcome,
       (CASE WHEN has_orders THEN 0 ELSE n_addr END)::INT AS addresses_removed,
       (CASE WHEN has_orders THEN 0 ELSE n_carts END)::BIGINT AS carts_detached
FROM j
