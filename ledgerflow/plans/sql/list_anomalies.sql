-- reads: ledger
, r(cat, lo, hi) AS (VALUES ('food', 20, 1500), ('travel', 10, 2000), ('entertainment', 50, 3000),
    ('shopping', 100, 5000), ('healthcare', 50, 15000), ('bills', 200, 6000), ('education', 500, 25000)),
s AS (SELECT l.*, CASE WHEN r.cat IS NOT NULL AND l.amount < r.lo THEN 0.8
                       WHEN r.cat IS NOT NULL AND l.amount > r.hi THEN 0.9 END AS confidence
      FROM ledger l LEFT JOIN r ON lower(l.category) = r.cat)
SELECT row_id, user_id, position, date, amount, description, category, confidence,
  CASE WHEN confidence > 0.8 THEN 'high' ELSE 'medium' END AS severity
FROM s WHERE confidence > 0.5
