-- reads: ledger
, lim AS (SELECT user_id, category, arg_max(limit_amount, (updated_at, limit_amount)) AS limit_amount FROM category_limits GROUP BY 1, 2),
s AS (SELECT l.user_id, l.category, l.limit_amount, coalesce(sum(g.amount::decimal(24,6))::double, 0) AS spent
      FROM lim l LEFT JOIN ledger g ON g.user_id = l.user_id AND g.category = l.category
      WHERE isfinite(l.limit_amount) AND l.limit_amount > 0 GROUP BY 1, 2, 3)
SELECT user_id, category, limit_amount, spent, limit_amount - spent AS remaining, 100 * (spent / limit_amount) AS percentage,
  CASE WHEN spent / limit_amount >= 1 THEN 'critical' WHEN spent / limit_amount >= 0.8 THEN 'warning' ELSE 'ok' END AS level
FROM s
