WITH o AS (
  SELECT year(created_at)::INT AS yr, month(created_at)::INT AS mo, carrier,
         (shipped_at::DATE - created_at::DATE) AS ship_days,
         (delivered_at::DATE - shipped_at::DATE) AS deliver_days,
         delivered_at::DATE > estimated_delivery AS late
  FROM shop_orders WHERE shipped_at IS NOT NULL
), g AS (
  SELECT yr, mo, carrier, count(*) AS shipped, sum(ship_days)::HUGEINT AS s1, count(ship_days) AS n1,
         count(deliver_days) AS delivered, sum(deliver_days)::HUGEINT AS s2, count(deliver_days) AS n2,
         count(*) FILTER (WHERE late) AS late
  FROM o GROUP BY ALL
)
SELECT yr, mo, carrier, shipped::BIGINT AS shipped_orders,
       ((sign(s1) * ((200 * abs(s1) + n1) // (2 * nullif(n1, 0))))::DECIMAL(38,0) * 0.01)::DECIMAL(10,2) AS avg_days_to_ship,
       delivered::BIGINT AS delivered_orders,
       ((sign(s2) * ((200 * abs(s2) + n2) // (2 * nullif(n2, 0))))::DECIMAL(38,0) * 0.01)::DECIMAL(10,2) AS avg_days_to_deliver,
       late::BIGINT AS late_deliveries
FROM g
