-- reads: ledger
, r(cat, lo, hi) AS (VALUES ('food', 20, 1500), ('travel', 10, 2000), ('entertainment', 50, 3000),
    ('shopping', 100, 5000), ('healthcare', 50, 15000), ('bills', 200, 6000), ('education', 500, 25000)),
listed AS (SELECT l.user_id, count(*) AS a FROM ledger l JOIN r ON lower(l.category) = r.cat
           WHERE l.amount < r.lo OR l.amount > r.hi GROUP BY l.user_id),
d AS (SELECT user_id, date::date AS day, sum(amount::decimal(24,6))::double AS total FROM ledger GROUP BY 1, 2),
c AS (SELECT user_id, count(*) AS days, stddev_samp(total) / (sum(total::decimal(24,6))::double / count(total)) AS cv FROM d GROUP BY user_id),
s AS (SELECT user_id, count(*) AS n, sum(amount::decimal(24,6))::double AS total, count(DISTINCT date::date) AS act
      FROM ledger GROUP BY user_id)
SELECT s.user_id, floor(total / act * 100 + 0.5 + 1e-6) / 100 AS daily_burn_rate,
  floor(total / act * 7 * 100 + 0.5 + 1e-6) / 100 AS weekly_projection,
  floor(total / act * 30 * 100 + 0.5 + 1e-6) / 100 AS monthly_projection,
  CASE WHEN days < 3 THEN 'insufficient_data' WHEN cv < 0.3 THEN 'very_consistent'
       WHEN cv < 0.6 THEN 'moderately_consistent' WHEN cv < 1 THEN 'variable' ELSE 'highly_variable' END AS consistency,
  floor(100.0 * coalesce(a, 0) / n * 100 + 0.5 + 1e-6) / 100 AS anomaly_rate
FROM s JOIN c USING (user_id) LEFT JOIN listed USING (user_id)
