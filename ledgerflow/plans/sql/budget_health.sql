-- reads: ledger
, bif AS (SELECT user_id, arg_max(amount, id) AS budget FROM budgets
        WHERE is_active AND DATE '2025-12-31' BETWEEN start_date AND end_date GROUP BY user_id),
summ AS (SELECT user_id, count(*) AS n, sum(amount::decimal(24,6))::double AS total, min(date) AS first_date,
           max(date) AS last_date, count(DISTINCT date::date) AS active_days,
           CAST(floor(epoch(max(date) - min(date)) / 86400) AS BIGINT) AS span_days FROM ledger GROUP BY user_id)
SELECT user_id, total / budget AS ratio, total / active_days * 30 AS pace,
  CASE WHEN total / budget > 0.9 THEN 'critical' WHEN total / budget > 0.8 THEN 'warning'
       WHEN total / active_days * 30 > budget - total THEN 'caution' WHEN total / budget < 0.3 THEN 'excellent'
       WHEN total / budget < 0.6 THEN 'good' ELSE 'fair' END AS label
FROM summ JOIN bif USING (user_id)
