WITH b AS (SELECT request_id, user_id, body::JSON AS j FROM api_requests WHERE route = '/api/predict/anomaly' AND json_valid(body)),
p AS (SELECT request_id, user_id,
        CASE WHEN json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.amount')::DOUBLE END AS amount,
        CASE WHEN json_type(j, '$.category') = 'VARCHAR' THEN json_extract_string(j, '$.category') END AS category FROM b),
r(cat, lo, hi) AS (VALUES ('food', 20, 1500), ('travel', 10, 2000), ('entertainment', 50, 3000),
    ('shopping', 100, 5000), ('healthcare', 50, 15000), ('bills', 200, 6000), ('education', 500, 25000)),
s AS (SELECT p.*,
  CASE WHEN p.category IS NULL OR p.category = '' THEN (p.amount < 10 OR p.amount > 10000)
       WHEN r.cat IS NOT NULL THEN (p.amount < r.lo OR p.amount > r.hi) ELSE false END AS is_anomaly,
  CASE WHEN p.category IS NULL OR p.category = '' THEN CASE WHEN p.amount < 10 OR p.amount > 10000 THEN 0.7 ELSE 0.3 END
       WHEN r.cat IS NOT NULL AND p.amount < r.lo THEN 0.8 WHEN r.cat IS NOT NULL AND p.amount > r.hi THEN 0.9 ELSE 0.2 END AS confidence
  FROM p LEFT JOIN r ON lower(p.category) = r.cat WHERE p.amount > 0)
SELECT request_id, user_id, amount, category, is_anomaly, confidence,
  CASE WHEN is_anomaly AND confidence > 0.8 THEN 'high' WHEN is_anomaly AND confidence > 0.5 THEN 'medium' ELSE 'low' END AS risk_level,
  is_anomaly AS review_advised
FROM s
