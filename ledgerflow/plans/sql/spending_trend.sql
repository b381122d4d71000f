-- reads: ledger
, d AS (SELECT user_id, date::date AS day, sum(amount::decimal(24,6))::double AS total FROM ledger GROUP BY 1, 2),
x AS (SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY day) - 1)::double AS xi FROM d),
a AS (SELECT user_id, count(*) AS days, regr_slope(total, xi) AS s, sum(total::decimal(24,6))::double / count(total) AS m FROM x GROUP BY user_id)
SELECT user_id, days, CASE WHEN days >= 3 THEN s END AS slope,
  CASE WHEN days < 3 THEN 'insufficient_data' WHEN s > 0.05 * m THEN 'increasing'
       WHEN s < -0.05 * m THEN 'decreasing' ELSE 'stable' END AS label
FROM a
