WITH ls AS (
  SELECT order_id, count(*) AS n, sum(line_total) AS s,
         bool_or(line_total <> quantity * unit_price) AS bad
  FROM order_lines GROUP BY order_id
), paid AS (
  SELECT DISTINCT o.order_id FROM shop_orders o JOIN payments p ON p.order_id = o.order_id
  WHERE p.status = 'captured' AND p.amount = o.order_total
)
SELECT o.order_id, 'NO_LINES' AS rule FROM shop_orders o LEFT JOIN ls USING (order_id) WHERE ls.n IS NULL
UNION ALL
SELECT o.order_id, 'SUBTOTAL_MISMATCH' FROM shop_orders o JOIN ls USING (order_id) WHERE o.subtotal <> ls.s
UNION ALL
SELECT o.order_id, 'LINE_MISMATCH' FROM shop_orders o JOIN ls USING (order_id) WHERE ls.bad
UNION ALL
SELECT order_id, 'TAX_MISMATCH' FROM shop_orders
WHERE tax_amount <> round((subtotal - discount_amount) * 0.0875, 2)
UNION ALL
SELECT order_id, 'TOTAL_MISMATCH' FROM shop_orders
WHERE order_total <> subtotal - discount_amount + shipping_cost + tax_amount
UNION ALL
SELECT order_id, 'NEGATIVE_TOTAL' FROM shop_orders WHERE order_total < 0
UNION ALL
SELECT o.order_id, 'UNPAID' FROM shop_orders o
WHERE o.status IN ('shipped', 'delivered') AND o.order_id NOT IN (SELECT order_id FROM paid)
