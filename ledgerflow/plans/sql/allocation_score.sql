WITH parsed AS (
WITH b AS (SELECT request_id, user_id, route, body::JSON AS j FROM api_requests WHERE json_valid(body)),
e AS (SELECT request_id, user_id, route, pos, json_extract(j, '$.expenses[' || pos || ']') AS x
      FROM (SELECT *, unnest(range(CASE WHEN json_type(j, '$.expenses') = 'ARRAY'
                                        THEN CAST(json_array_length(j, '$.expenses') AS BIGINT) ELSE 0 END)) AS pos FROM b)),
t AS (SELECT *, json_type(x, '$.date') AS td, json_type(x, '$.amount') AS ta, json_type(x, '$.category') AS tc,
        json_type(x, '$.description') AS tdesc FROM e)
SELECT request_id, user_id, route, CAST(pos AS INTEGER) AS position,
  CASE WHEN td = 'VARCHAR' AND regexp_full_match(json_extract_string(x, '$.date'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
         THEN try_strptime(json_extract_string(x, '$.date'), '%Y-%m-%dT%H:%M:%S')
       WHEN td = 'VARCHAR' AND regexp_full_match(json_extract_string(x, '$.date'), '\d{4}-\d{2}-\d{2}')
         THEN try_strptime(json_extract_string(x, '$.date'), '%Y-%m-%d') END AS date,
  CASE WHEN ta IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN json_extract(x, '$.amount')::DOUBLE
       WHEN ta = 'VARCHAR' AND regexp_full_match(json_extract_string(x, '$.amount'), '[+-]?(\d+(\.\d*)?|\.\d+)')
         THEN json_extract_string(x, '$.amount')::DOUBLE END AS amount,
  CASE WHEN tc = 'VARCHAR' THEN json_extract_string(x, '$.category') END AS category,
  CASE WHEN tdesc = 'VARCHAR' THEN json_extract_string(x, '$.description') END AS description
FROM t
),
b AS (SELECT request_id, body::JSON AS j FROM api_requests WHERE route = '/api/predict/optimize/allocations' AND json_valid(body)),
params AS (SELECT request_id,
    CASE WHEN json_type(j, '$.budget') IS NULL THEN 10000.0
         WHEN json_type(j, '$.budget') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_extract(j, '$.budget')::DOUBLE > 0
         THEN json_extract(j, '$.budget')::DOUBLE END AS budget,
    CASE WHEN json_type(j, '$.target_days') IS NULL THEN 30
         WHEN json_type(j, '$.target_days') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_extract(j, '$.target_days')::DOUBLE > 0
           AND json_extract(j, '$.target_days')::DOUBLE = floor(json_extract(j, '$.target_days')::DOUBLE)
         THEN CAST(json_extract(j, '$.target_days')::DOUBLE AS INTEGER) END AS d FROM b),
p AS (SELECT * FROM params WHERE budget IS NOT NULL AND d IS NOT NULL),
rows AS (SELECT request_id, date, amount, category FROM parsed
         WHERE route = '/api/predict/optimize/allocations' AND date IS NOT NULL AND amount IS NOT NULL
           AND request_id IN (SELECT request_id FROM p)),
cd AS (SELECT request_id, category, date::date AS day, sum(amount::decimal(24,6))::double AS t, count(*) AS n FROM rows GROUP BY 1, 2, 3),
cx AS (SELECT *, (row_number() OVER (PARTITION BY request_id, category ORDER BY day) - 1)::double AS x FROM cd),
ca AS (SELECT request_id, category, count(*) AS days, sum(n) AS nrows, sum(t::decimal(24,6))::double / count(t) AS m, regr_slope(t, x) AS s,
         sum(t) / sum(n) AS mean_amount FROM cx GROUP BY 1, 2),
trend AS (SELECT ca.request_id, ca.category,
    CASE WHEN nrows >= 2 AND days >= 2 THEN greatest(0, (m + least(greatest(s, -0.1 * m), 0.1 * m) * p.d / 2) * p.d)
         ELSE mean_amount * p.d / 30 END AS predicted FROM ca JOIN p USING (request_id)),
cs AS (SELECT request_id, category, sum(amount::decimal(24,6))::double AS s, count(*) AS n FROM rows GROUP BY 1, 2),
tot AS (SELECT request_id, sum(s) AS total FROM cs GROUP BY 1),
j AS (SELECT cs.*, trend.predicted, p.budget, p.d, p.budget - tot.total AS remaining,
        floor(cs.s / cs.n * 100 + 0.5 + 1e-6) / 100 AS average
      FROM cs JOIN trend ON cs.request_id = trend.request_id AND cs.category IS NOT DISTINCT FROM trend.category
      JOIN p ON p.request_id = cs.request_id JOIN tot ON tot.request_id = cs.request_id),
a AS (SELECT *, CASE WHEN category IN ('Food', 'Healthcare', 'Bills', 'Education') THEN greatest(1.2 * predicted, 0.8 * average * d / 30)
                     WHEN category IN ('Travel', 'Entertainment', 'Shopping') THEN 0.85 * predicted ELSE predicted END AS a
      FROM j WHERE remaining > 0),
f AS (SELECT *, sum(a) OVER (PARTITION BY request_id) AS sa FROM a),
alloc AS (SELECT request_id, floor(s * 100 + 0.5 + 1e-6) / 100 AS spent,
    CASE WHEN sa > remaining THEN floor((floor(a * 100 + 0.5 + 1e-6) / 100) * (remaining / sa) * 100 + 0.5 + 1e-6) / 100
         ELSE floor(a * 100 + 0.5 + 1e-6) / 100 END AS budget FROM f),
pts AS (SELECT request_id, sum(CASE WHEN budget / spent BETWEEN 0.8 AND 1.2 THEN 20 WHEN budget / spent BETWEEN 0.6 AND 1.4 THEN 10
                                    ELSE 0 END) AS points FROM alloc WHERE spent > 0 GROUP BY 1),
state AS (SELECT tot.request_id, p.budget - tot.total AS remaining FROM tot JOIN p USING (request_id))
SELECT request_id, CASE WHEN remaining > 0 THEN 'ok' ELSE 'budget_exceeded' END AS status,
  CASE WHEN remaining > 0 THEN CAST(least(100, coalesce(points, 0)) AS INTEGER) END AS score
FROM state LEFT JOIN pts USING (request_id)
