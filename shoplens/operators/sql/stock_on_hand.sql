WITH m AS (SELECT DISTINCT * FROM stock_movements),
v AS (
  SELECT product_id, v.variant_id AS variant_id, v.stock_level AS opening_stock
  FROM (SELECT product_id, unnest(variants) AS v FROM products)
), keys AS (
  SELECT product_id, NULL::BIGINT AS variant_id, stock_level AS opening_stock FROM products
  UNION ALL SELECT product_id, variant_id, opening_stock FROM v
)
SELECT k.product_id, k.variant_id, k.opening_stock::INT AS opening_stock,
       coalesce(CASE WHEN k.variant_id IS NULL
                     THEN (SELECT sum(delta) FROM m WHERE m.variant_id IS NULL AND m.product_id = k.product_id)
                     ELSE (SELECT sum(delta) FROM m WHERE m.variant_id = k.variant_id) END, 0)::BIGINT AS movement_units,
       (k.opening_stock + coalesce(CASE WHEN k.variant_id IS NULL
                     THEN (SELECT sum(delta) FROM m WHERE m.variant_id IS NULL AND m.product_id = k.product_id)
                     ELSE (SELECT sum(delta) FROM m WHERE m.variant_id = k.variant_id) END, 0))::BIGINT AS stock_on_hand
FROM keys k
