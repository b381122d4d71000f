-- reads: ledger
, c AS (SELECT user_id, category, sum(amount::decimal(24,6))::double AS t, count(*) AS n,
          coalesce(stddev_samp(amount), 0) AS sd, min(amount) AS mn, max(amount) AS mx
        FROM ledger GROUP BY user_id, category)
SELECT user_id, category, floor(t * 100 + 0.5 + 1e-6) / 100 AS total,
  floor(t / n * 100 + 0.5 + 1e-6) / 100 AS mean, n, floor(sd * 100 + 0.5 + 1e-6) / 100 AS stddev,
  floor(mn * 100 + 0.5 + 1e-6) / 100 AS min_amount, floor(mx * 100 + 0.5 + 1e-6) / 100 AS max_amount,
  floor(100 * t / sum(t::decimal(24,6)) OVER (PARTITION BY user_id)::double * 10 + 0.5 + 1e-6) / 10 AS percent
FROM c
