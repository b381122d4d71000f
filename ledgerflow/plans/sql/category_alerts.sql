-- reads: ledger
, lim AS (SELECT user_id, category, arg_max(limit_amount, (updated_at, limit_amount)) AS limit_amount
          FROM category_limits GROUP BY 1, 2),
s AS (SELECT user_id, category, sum(amount::decimal(24,6))::double AS spent FROM ledger GROUP BY 1, 2),
j AS (SELECT s.*, lim.limit_amount, s.spent / lim.limit_amount AS ratio FROM s JOIN lim USING (user_id, category)
      WHERE lim.limit_amount > 0)
SELECT user_id, category, CASE WHEN ratio >= 1 THEN 'critical' ELSE 'warning' END AS severity, spent, limit_amount,
  100 * ratio AS percentage, CASE WHEN ratio >= 1 THEN spent - limit_amount END AS overspend,
  CASE WHEN ratio < 1 THEN limit_amount - spent END AS remaining
FROM j WHERE ratio >= 0.8
