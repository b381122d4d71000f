-- reads: ledger
, d AS (SELECT user_id, date::date AS day, sum(amount::decimal(24,6)) AS t, count(*) AS n FROM ledger GROUP BY 1, 2),
s AS (SELECT b.id, coalesce(sum(d.t)::double, 0) AS spent, coalesce(sum(d.n), 0)::bigint AS n
      FROM budgets b LEFT JOIN d ON d.user_id = b.user_id AND d.day BETWEEN b.start_date AND b.end_date GROUP BY 1),
-- the first day on which the days up to it add up to the amount
x AS (SELECT b.id, min(d.day) AS day FROM budgets b JOIN d ON d.user_id = b.user_id AND d.day BETWEEN b.start_date AND b.end_date
      WHERE (SELECT sum(e.t)::double FROM d e WHERE e.user_id = b.user_id AND e.day BETWEEN b.start_date AND d.day) >= b.amount
      GROUP BY 1)
SELECT b.id AS budget_id, b.user_id, b.start_date, b.end_date, b.amount, s.spent, s.n,
  CASE WHEN u THEN s.spent / b.amount END AS share, CASE WHEN u THEN x.day END AS exhausted_on,
  CASE WHEN NOT u THEN NULL WHEN s.spent >= b.amount THEN 'exceeded' WHEN b.end_date >= DATE '2025-12-31' THEN 'open' ELSE 'kept' END AS outcome
FROM (SELECT *, isfinite(amount) AND amount > 0 AS u FROM budgets) b JOIN s USING (id) LEFT JOIN x USING (id)
