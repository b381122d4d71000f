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
b AS (SELECT request_id, body::JSON AS j FROM api_requests WHERE route = '/api/predict/budget/depletion' AND json_valid(body)),
bud AS (SELECT request_id, CASE WHEN json_type(j, '$.budget') IS NULL THEN 10000.0
                                 WHEN json_type(j, '$.budget') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_extract(j, '$.budget')::DOUBLE > 0
                                 THEN json_extract(j, '$.budget')::DOUBLE END AS budget FROM b),
a AS (SELECT request_id, sum(amount::decimal(24,6))::double AS total_spent, count(*) AS n, count(DISTINCT date::date) AS days
      FROM parsed WHERE route = '/api/predict/budget/depletion' AND date IS NOT NULL AND amount IS NOT NULL GROUP BY 1)
SELECT request_id, budget, total_spent, budget - total_spent AS remaining,
  CASE WHEN budget - total_spent <= 0 THEN 0 WHEN total_spent / days > 0 THEN CAST(floor((budget - total_spent) / (total_spent / days)) AS BIGINT) END AS depletion_days,
  total_spent / n AS daily_burn_rate,
  CASE WHEN budget - total_spent > 0.3 * budget THEN 'healthy' WHEN budget - total_spent > 0 THEN 'warning' ELSE 'critical' END AS status
FROM a JOIN bud USING (request_id) WHERE budget IS NOT NULL
