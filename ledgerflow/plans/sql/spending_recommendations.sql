-- reads: ledger
, r(cat, lo, hi) AS (VALUES ('food', 20, 1500), ('travel', 10, 2000), ('entertainment', 50, 3000),
    ('shopping', 100, 5000), ('healthcare', 50, 15000), ('bills', 200, 6000), ('education', 500, 25000)),
n AS (SELECT user_id, count(*) AS n FROM ledger GROUP BY 1),
listed AS (SELECT l.user_id, count(*) AS a FROM ledger l JOIN r ON lower(l.category) = r.cat
           WHERE l.amount < r.lo OR l.amount > r.hi GROUP BY 1),
c AS (SELECT user_id, category, sum(amount::decimal(24,6))::double AS t, count(*) AS cn, coalesce(stddev_samp(amount), 0) AS sd
      FROM ledger GROUP BY 1, 2),
cst AS (SELECT user_id, category, floor(t * 100 + 0.5 + 1e-6) / 100 AS total, floor(t / cn * 100 + 0.5 + 1e-6) / 100 AS mean, cn,
          floor(sd * 100 + 0.5 + 1e-6) / 100 AS stddev,
          floor(100 * t / sum(t::decimal(24,6)) OVER (PARTITION BY user_id)::double * 10 + 0.5 + 1e-6) / 10 AS percent FROM c),
top AS (SELECT user_id, arg_min(category, (-total, category)) AS cat, arg_min(percent, (-total, category)) AS pct FROM cst GROUP BY 1),
d AS (SELECT user_id, date::date AS day, sum(amount::decimal(24,6))::double AS total FROM ledger GROUP BY 1, 2),
x AS (SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY day) - 1)::double AS xi FROM d),
tr AS (SELECT user_id, count(*) AS days, regr_slope(total, xi) AS s, sum(total::decimal(24,6))::double / count(total) AS m FROM x GROUP BY 1),
wk AS (SELECT user_id, sum(CASE WHEN isodow(date) >= 6 THEN amount END::decimal(24,6))::double / count(CASE WHEN isodow(date) >= 6 THEN amount END) AS we, sum(CASE WHEN isodow(date) < 6 THEN amount END::decimal(24,6))::double / count(CASE WHEN isodow(date) < 6 THEN amount END) AS wd
       FROM ledger GROUP BY 1),
cand AS (
  SELECT n.user_id, 1 AS rule, NULL::varchar AS category, 'anomaly_alert' AS type, 'high' AS priority FROM n JOIN listed USING (user_id) WHERE a > 0.1 * n
  UNION ALL SELECT user_id, 2, cat, 'category_dominance', 'medium' FROM top WHERE pct > 40
  UNION ALL SELECT user_id, 3, category, 'high_variance', 'medium' FROM cst WHERE stddev > 0.8 * mean AND cn > 3
  UNION ALL SELECT user_id, 4, NULL, 'increasing_trend', 'high' FROM tr WHERE days >= 3 AND s > 0.05 * m
  UNION ALL SELECT user_id, 5, NULL, 'weekend_spending', 'low' FROM wk WHERE we IS NOT NULL AND wd IS NOT NULL AND we > 1.2 * wd
  UNION ALL SELECT user_id, 6, NULL, 'ml_enhancement', 'low' FROM n
  UNION ALL SELECT user_id, 7, NULL, 'data_rich', 'low' FROM n WHERE n > 100),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rule, category NULLS FIRST) AS rk FROM cand)
SELECT user_id, CAST(rk AS INTEGER) AS rank, type, priority, category FROM ranked WHERE rk <= 5
