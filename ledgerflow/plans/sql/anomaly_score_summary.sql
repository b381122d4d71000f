-- reads: ledger
, r(cat, lo, hi) AS (VALUES ('food', 20, 1500), ('travel', 10, 2000), ('entertainment', 50, 3000),
    ('shopping', 100, 5000), ('healthcare', 50, 15000), ('bills', 200, 6000), ('education', 500, 25000)),
s AS (SELECT l.user_id, CASE WHEN r.cat IS NOT NULL THEN (l.amount < r.lo OR l.amount > r.hi) ELSE false END AS f,
        CASE WHEN r.cat IS NOT NULL AND l.amount < r.lo THEN 0.8 WHEN r.cat IS NOT NULL AND l.amount > r.hi THEN 0.9 ELSE 0.2 END AS c
      FROM ledger l LEFT JOIN r ON lower(l.category) = r.cat)
SELECT user_id, count(*) FILTER (WHERE NOT f) AS normal, count(*) FILTER (WHERE f) AS anomalous,
  count(*) FILTER (WHERE f) / count(*) AS anomaly_rate, min(c) AS min_confidence, max(c) AS max_confidence
FROM s GROUP BY user_id
