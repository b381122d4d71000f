-- reads: ledger
, bif AS (SELECT user_id, arg_max(amount, id) AS budget FROM budgets
        WHERE is_active AND DATE '2025-12-31' BETWEEN start_date AND end_date GROUP BY user_id)
, cs AS (SELECT user_id, category, sum(amount::decimal(24,6))::double AS s FROM ledger GROUP BY 1, 2),
top AS (SELECT user_id, arg_min(category, (-(floor(s * 100 + 0.5 + 1e-6) / 100), category)) AS top_category FROM cs GROUP BY 1),
u AS (SELECT user_id, sum(amount::decimal(24,6))::double AS spent, count(DISTINCT date::date) AS d FROM ledger GROUP BY 1)
SELECT user_id, budget, spent, budget - spent AS remaining, 30 AS days_remaining,
  floor((budget - spent) / 30 * 100 + 0.5 + 1e-6) / 100 AS recommended_daily_total,
  floor(spent / d * 100 + 0.5 + 1e-6) / 100 AS current_daily_average,
  floor(spent / d * 30 * 100 + 0.5 + 1e-6) / 100 AS projection,
  CASE WHEN spent / budget > 0.9 THEN 'critical' WHEN spent / budget > 0.8 THEN 'warning'
       WHEN spent / d * 30 > budget - spent THEN 'caution' WHEN spent / budget < 0.3 THEN 'excellent'
       WHEN spent / budget < 0.6 THEN 'good' ELSE 'fair' END AS health,
  top_category, 'rule_based' AS strategy
FROM u JOIN bif USING (user_id) JOIN top USING (user_id) WHERE budget - spent > 0
