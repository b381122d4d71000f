-- reads: ledger
, r(cat, lo, hi) AS (VALUES ('food', 20, 1500), ('travel', 10, 2000), ('entertainment', 50, 3000),
    ('shopping', 100, 5000), ('healthcare', 50, 15000), ('bills', 200, 6000), ('education', 500, 25000)),
s AS (SELECT l.row_id, l.user_id, l.category, l.amount,
        CASE WHEN r.cat IS NOT NULL THEN (l.amount < r.lo OR l.amount > r.hi) ELSE false END AS is_anomaly,
        CASE WHEN r.cat IS NOT NULL AND l.amount < r.lo THEN 0.8 WHEN r.cat IS NOT NULL AND l.amount > r.hi THEN 0.9 ELSE 0.2 END AS confidence
      FROM ledger l LEFT JOIN r ON lower(l.category) = r.cat)
SELECT row_id, user_id, category, is_anomaly, confidence,
  CASE WHEN is_anomaly AND confidence > 0.7 THEN 'high' WHEN is_anomaly THEN 'medium' ELSE 'normal' END AS level,
  category IN ('Food', 'Healthcare', 'Bills', 'Education') AS is_essential, is_anomaly OR amount > 1000 AS review
FROM s
