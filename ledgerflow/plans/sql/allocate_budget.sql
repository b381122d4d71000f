-- reads: ledger
, bif AS (SELECT user_id, arg_max(amount, id) AS budget FROM budgets
        WHERE is_active AND DATE '2025-12-31' BETWEEN start_date AND end_date GROUP BY user_id)
, cd AS (SELECT user_id, category, date::date AS day, sum(amount::decimal(24,6))::double AS t, count(*) AS n
       FROM ledger GROUP BY 1, 2, 3),
cx AS (SELECT *, (row_number() OVER (PARTITION BY user_id, category ORDER BY day) - 1)::double AS x FROM cd),
ca AS (SELECT user_id, category, count(*) AS days, sum(n) AS rows, sum(t::decimal(24,6))::double / count(t) AS m, regr_slope(t, x) AS s,
         sum(t) / sum(n) AS mean_amount FROM cx GROUP BY 1, 2),
trend AS (SELECT user_id, category,
  CASE WHEN rows >= 2 AND days >= 2 THEN greatest(0, (m + least(greatest(s, -0.1 * m), 0.1 * m) * 30 / 2) * 30)
       ELSE mean_amount * 30 / 30 END AS predicted FROM ca)
, cs AS (SELECT user_id, category, sum(amount::decimal(24,6))::double AS s, count(*) AS n, count(DISTINCT date::date) AS d
         FROM ledger GROUP BY 1, 2),
j AS (SELECT cs.*, trend.predicted, bif.budget, bif.budget - sum(cs.s) OVER (PARTITION BY cs.user_id) AS remaining,
        floor(cs.s / cs.n * 100 + 0.5 + 1e-6) / 100 AS average
      FROM cs JOIN trend USING (user_id, category) JOIN bif USING (user_id)),
a AS (SELECT *, CASE WHEN category IN ('Food', 'Healthcare', 'Bills', 'Education') THEN greatest(1.2 * predicted, 0.8 * average * 30 / 30)
                     WHEN category IN ('Travel', 'Entertainment', 'Shopping') THEN 0.85 * predicted ELSE predicted END AS a
      FROM j WHERE remaining > 0),
f AS (SELECT *, sum(a) OVER (PARTITION BY user_id) AS sa FROM a)
SELECT user_id, category, floor(s * 100 + 0.5 + 1e-6) / 100 AS spent, average, predicted,
  CASE WHEN sa > remaining THEN floor((floor(a * 100 + 0.5 + 1e-6) / 100) * (remaining / sa) * 100 + 0.5 + 1e-6) / 100
       ELSE floor(a * 100 + 0.5 + 1e-6) / 100 END AS budget,
  CASE WHEN sa > remaining THEN floor((floor(a / 30 * 100 + 0.5 + 1e-6) / 100) * (remaining / sa) * 100 + 0.5 + 1e-6) / 100
       ELSE floor(a / 30 * 100 + 0.5 + 1e-6) / 100 END AS daily_limit,
  floor(s / d * 100 + 0.5 + 1e-6) / 100 AS velocity,
  CASE WHEN category IN ('Food', 'Healthcare', 'Bills', 'Education') THEN 'high'
       WHEN category IN ('Travel', 'Entertainment', 'Shopping') THEN 'low' ELSE 'medium' END AS priority
FROM f
