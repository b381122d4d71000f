-- reads: ledger
, m AS (SELECT user_id, date_trunc('month', date)::date AS first, sum(amount::decimal(24,6))::double AS total, count(*) AS n
        FROM ledger GROUP BY 1, 2),
b AS (SELECT user_id, start_date AS first, arg_max(amount, id) AS budget FROM budgets
      WHERE day(start_date) = 1 AND end_date = last_day(start_date) GROUP BY 1, 2)
SELECT user_id, year(first)::int AS year, month(first)::int AS month, total, n, budget,
  CASE WHEN isfinite(budget) AND budget > 0 THEN total / budget END AS share
FROM m LEFT JOIN b USING (user_id, first)
