WITH a AS (
  SELECT DISTINCT customer_id, date_trunc('month', created_at) AS m FROM shop_orders WHERE status <> 'cancelled'
), f AS (SELECT customer_id, min(m) AS cohort FROM a GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT strftime(f.cohort, '%Y-%m') AS cohort_month,
       ((year(a.m) - year(f.cohort)) * 12 + month(a.m) - month(f.cohort))::INT AS month_offset,
       count(*)::BIGINT AS customers, s.cohort_size::BIGINT AS cohort_size
FROM a JOIN f USING (customer_id) JOIN s USING (cohort)
GROUP BY ALL
