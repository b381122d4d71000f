-- reads: ledger
, d AS (SELECT user_id, date::date AS day, sum(amount::decimal(24,6))::double AS total FROM ledger GROUP BY 1, 2)
SELECT user_id, day, CAST(day - min(day) OVER (PARTITION BY user_id) + 1 AS INTEGER) AS days_since_start,
  CAST(isodow(day) - 1 AS INTEGER) AS weekday, CAST(day(day) AS INTEGER) AS day_of_month, CAST(month(day) AS INTEGER) AS month,
  sum(total::decimal(24,6)) OVER (PARTITION BY user_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::double / count(*) OVER (PARTITION BY user_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS recent_avg,
  total AS daily_total, sum(total::decimal(24,6)) OVER (PARTITION BY user_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::double AS cumulative
FROM d
