-- reads: ledger
, d AS (SELECT user_id, date::date AS day, sum(amount::decimal(24,6)) AS total FROM ledger GROUP BY 1, 2),
x AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY day) - 1 AS xi,
        count(*) OVER (PARTITION BY user_id) AS k FROM d),
a AS (SELECT user_id, count(*) AS days, sum((2 * xi - (k - 1))::decimal(20,0) * total) AS num FROM x GROUP BY user_id)
SELECT user_id, days, CASE WHEN days < 2 THEN 'insufficient_data' WHEN num > 0 THEN 'increasing'
  WHEN num < 0 THEN 'decreasing' ELSE 'stable' END AS label FROM a
