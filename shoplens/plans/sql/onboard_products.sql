WITH s AS (
  SELECT product_id, name, upper(sku) AS sku_u,
         (name IS NULL OR name = '' OR sku IS NULL OR sku = '' OR category_id IS NULL OR price IS NULL OR price = 0) AS missing
  FROM products
), f AS (SELECT sku_u, min(product_id) AS first_id FROM s WHERE NOT missing GROUP BY sku_u)
SELECT s.product_id,
       CASE WHEN missing THEN 'MISSING_FIELDS' WHEN s.product_id <> f.first_id THEN 'DUPLICATE_SKU' ELSE 'OK' END AS status,
       CASE WHEN NOT missing AND s.product_id = f.first_id THEN s.sku_u END AS sku,
       CASE WHEN NOT missing AND s.product_id = f.first_id THEN
         regexp_replace(regexp_replace(regexp_replace(lower(name), '[^a-z0-9]+', '-', 'g'), '^-', ''), '-$', '') || '-' || s.product_id
       END AS slug
FROM s LEFT JOIN f USING (sku_u)
