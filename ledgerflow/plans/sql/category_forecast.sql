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
b AS (SELECT request_id, body::JSON AS j FROM api_requests WHERE route = '/api/predict/spending/forecast' AND json_valid(body)),
dd AS (SELECT request_id, CASE WHEN json_type(j, '$.days') IS NULL THEN 30
                               WHEN json_type(j, '$.days') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                                 AND json_extract(j, '$.days')::DOUBLE BETWEEN 1 AND 365
                                 AND json_extract(j, '$.days')::DOUBLE = floor(json_extract(j, '$.days')::DOUBLE)
                               THEN CAST(json_extract(j, '$.days')::DOUBLE AS INTEGER) END AS days FROM b),
rows AS (SELECT * FROM parsed WHERE route = '/api/predict/spending/forecast' AND date IS NOT NULL AND amount IS NOT NULL),
a AS (SELECT request_id, sum(amount::decimal(24,6))::double AS total, stddev_samp(amount) AS sd,
        CAST(floor(epoch(max(date) - min(date)) / 86400) AS BIGINT) AS span FROM rows GROUP BY 1),
r AS (SELECT a.*, dd.days FROM a JOIN dd USING (request_id) WHERE dd.days IS NOT NULL)
, c AS (SELECT request_id, category, sum(amount::decimal(24,6))::double AS ct FROM rows WHERE category IS NOT NULL GROUP BY 1, 2)
SELECT request_id, category, floor(ct / greatest(span, 1) * 100 + 0.5 + 1e-6) / 100 AS daily_average,
  floor(ct / greatest(span, 1) * days * 100 + 0.5 + 1e-6) / 100 AS total_forecast
FROM c JOIN r USING (request_id)
