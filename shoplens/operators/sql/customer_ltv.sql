-- Customers joined to their non-cancelled orders; means use integer half-up rounding on cents.
WITH j AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.email, c.created_at AS member_since,
         o.order_id, o.order_total, o.created_at AS ordered_at
  FROM customers c
  LEFT JOIN shop_orders o ON o.customer_id = c.customer_id AND o.status <> 'cancelled'
), g AS (
  SELECT customer_id, first_name, last_name, email, member_since,
         count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
         sum(order_total) AS ltv, sum((order_total * 100)::HUGEINT) AS cents, count(order_total) AS n_totals,
         max(order_total) AS largest, max(ordered_at) AS last_order
  FROM j GROUP BY ALL
)
SELECT customer_id, first_name, last_name, email, member_since,
       n_orders::BIGINT AS total_orders,
       ltv::DECIMAL(20,2) AS lifetime_value,
       ((sign(cents) * ((2 * abs(cents) + n_totals) // (2 * nullif(n_totals, 0))))::DECIMAL(38,0) * 0.01)::DECIMAL(14,2) AS avg_order_value,
       largest::DECIMAL(10,2) AS largest_order,
       last_order AS last_order_date,
       (DATE '2026-01-01' - last_order::DATE)::INT AS days_since_last_order,
       0::BIGINT AS cancelled_orders,
       ((sign(cents) * ((2 * abs(cents) + n_orders) // (2 * nullif(n_orders, 0))))::DECIMAL(38,0) * 0.01)::DECIMAL(14,2) AS avg_basket,
       CASE WHEN ltv > 2000 AND n_rows >= 5 THEN 'VIP'
            WHEN ltv > 500 AND n_rows >= 2 THEN 'Regular'
            WHEN n_rows = 1 THEN 'New'
            ELSE 'Occasional' END AS customer_tier
FROM g
