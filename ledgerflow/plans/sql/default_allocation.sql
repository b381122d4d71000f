-- reads: ledger
, bif AS (SELECT user_id, arg_max(amount, id) AS budget FROM budgets
        WHERE is_active AND DATE '2025-12-31' BETWEEN start_date AND end_date GROUP BY user_id)
, t(category, share, priority) AS (VALUES ('Food', 0.30, 'high'), ('Bills', 0.25, 'high'), ('Travel', 0.15, 'medium'),
    ('Shopping', 0.12, 'medium'), ('Entertainment', 0.08, 'medium'), ('Healthcare', 0.06, 'high'), ('Education', 0.04, 'medium'))
SELECT b.user_id, t.category, floor(t.share::double * b.budget * 100 + 0.5 + 1e-6) / 100 AS budget,
  floor(t.share::double * b.budget / 30 * 100 + 0.5 + 1e-6) / 100 AS daily_limit, t.priority
FROM bif b, t WHERE b.user_id NOT IN (SELECT DISTINCT user_id FROM ledger)
