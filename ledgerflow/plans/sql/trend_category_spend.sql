-- reads: ledger
, cd AS (SELECT user_id, category, date::date AS day, sum(amount::decimal(24,6))::double AS t, count(*) AS n
       FROM ledger GROUP BY 1, 2, 3),
cx AS (SELECT *, (row_number() OVER (PARTITION BY user_id, category ORDER BY day) - 1)::double AS x FROM cd),
ca AS (SELECT user_id, category, count(*) AS days, sum(n) AS rows, sum(t::decimal(24,6))::double / count(t) AS m, regr_slope(t, x) AS s,
         sum(t) / sum(n) AS mean_amount FROM cx GROUP BY 1, 2),
trend AS (SELECT user_id, category,
  CASE WHEN rows >= 2 AND days >= 2 THEN greatest(0, (m + least(greatest(s, -0.1 * m), 0.1 * m) * 30 / 2) * 30)
       ELSE mean_amount * 30 / 30 END AS predicted FROM ca)
SELECT * FROM trend
