-- Headline figures; the average and the rate use integer half-up rounding on cents.
WITH a AS (
  SELECT count(*) AS n,
         sum(order_total) FILTER (WHERE status <> 'cancelled') AS revenue,
         count(DISTINCT customer_id) AS customers,
         sum((order_total * 100)::HUGEINT) FILTER (WHERE status <> 'cancelled') AS kept_cents,
         count(*) FILTER (WHERE status <> 'cancelled') AS kept_n,
         count(*) FILTER (WHERE status = 'cancelled') AS cancelled_n
  FROM shop_orders
)
SELECT n::BIGINT AS total_orders,
       revenue::DECIMAL(20,2) AS total_revenue,
       customers::BIGINT AS total_customers,
       ((sign(kept_cents) * ((2 * abs(kept_cents) + kept_n) // (2 * nullif(kept_n, 0))))::DECIMAL(38,0) * 0.01)::DECIMAL(14,2) AS avg_order_value,
       (((2000 * cancelled_n + n) // (2 * nullif(n, 0)))::DECIMAL(38,0) * 0.1)::DECIMAL(6,1) AS cancel_rate
FROM a
