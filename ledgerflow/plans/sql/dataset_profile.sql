-- reads: ledger
SELECT user_id, count(*) AS n, min(date) AS first_date, max(date) AS last_date,
  CAST(floor(epoch(max(date) - min(date)) / 86400) AS BIGINT) AS span_days,
  CAST(floor(epoch(max(date) - min(date)) / 86400) AS BIGINT) + 1 AS days_covered,
  sum(amount::decimal(24,6))::double AS total, sum(amount::decimal(24,6))::double / count(*) AS mean,
  quantile_cont(amount, 0.5) AS median, min(amount) AS min_amount, max(amount) AS max_amount,
  count(DISTINCT date::date) AS active_days,
  sum(amount::decimal(24,6))::double / count(DISTINCT date::date) AS daily_average
FROM ledger GROUP BY user_id
