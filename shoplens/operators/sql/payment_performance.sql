WITH g AS (
  SELECT method, count(*) AS n, sum(amount) AS total, sum((amount * 100)::HUGEINT) AS cents, count(amount) AS n_amount,
         count(*) FILTER (WHERE status = 'captured') AS ok, count(*) FILTER (WHERE status = 'failed') AS bad
  FROM payments GROUP BY method
)
SELECT method, n::BIGINT AS transactions, total::DECIMAL(20,2) AS total_processed,
       ((sign(cents) * ((2 * abs(cents) + n_amount) // (2 * nullif(n_amount, 0))))::DECIMAL(38,0) * 0.01)::DECIMAL(14,2) AS avg_amount,
       ok::BIGINT AS successful, bad::BIGINT AS failed,
       (((2000 * ok + n) // (2 * n))::DECIMAL(38,0) * 0.1)::DECIMAL(6,1) AS success_rate_pct
FROM g
