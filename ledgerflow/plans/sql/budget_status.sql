-- reads: ledger
, bif AS (SELECT user_id, arg_max(amount, id) AS budget FROM budgets
        WHERE is_active AND DATE '2025-12-31' BETWEEN start_date AND end_date GROUP BY user_id),
summ AS (SELECT user_id, count(*) AS n, sum(amount::decimal(24,6))::double AS total, min(date) AS first_date,
           max(date) AS last_date, count(DISTINCT date::date) AS active_days,
           CAST(floor(epoch(max(date) - min(date)) / 86400) AS BIGINT) AS span_days FROM ledger GROUP BY user_id)
SELECT user_id, budget, total AS spent, budget - total AS remaining, 100 * total / budget AS percent_used,
  total / greatest(span_days, 1) AS daily_average,
  CASE WHEN budget - total <= 0 THEN 0 WHEN total / active_days > 0 THEN CAST(floor((budget - total) / (total / active_days)) AS BIGINT) END AS depletion_days,
  CASE WHEN budget - total > 0.3 * budget THEN 'healthy' WHEN budget - total > 0 THEN 'warning' ELSE 'exceeded' END AS status
FROM summ JOIN bif USING (user_id)
