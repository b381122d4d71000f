-- reads: ledger
, bif AS (SELECT user_id, arg_max(amount, id) AS budget FROM budgets
        WHERE is_active AND DATE '2025-12-31' BETWEEN start_date AND end_date GROUP BY user_id),
summ AS (SELECT user_id, count(*) AS n, sum(amount::decimal(24,6))::double AS total, min(date) AS first_date,
           max(date) AS last_date, count(DISTINCT date::date) AS active_days,
           CAST(floor(epoch(max(date) - min(date)) / 86400) AS BIGINT) AS span_days FROM ledger GROUP BY user_id)
SELECT user_id, CASE WHEN total / budget >= 0.9 THEN 'critical' ELSE 'warning' END AS severity, total AS spent, budget,
  100 * (total / budget) AS percentage, CASE WHEN total / budget >= 1 THEN total - budget END AS overspend,
  CASE WHEN total / budget < 1 THEN budget - total END AS remaining
FROM summ JOIN bif USING (user_id) WHERE total / budget >= 0.7
