-- reads: ledger
, c AS (SELECT l.*, b.id AS budget_id, b.amount AS budget
        FROM ledger l LEFT JOIN budgets b ON b.user_id = l.user_id AND l.date::date BETWEEN b.start_date AND b.end_date
        QUALIFY row_number() OVER (PARTITION BY l.user_id, l.position ORDER BY b.id DESC NULLS LAST, b.amount DESC NULLS LAST) = 1),
s AS (SELECT *, CASE WHEN budget_id IS NOT NULL THEN sum(amount::decimal(24,6)) OVER (PARTITION BY user_id, budget_id ORDER BY position)::double END AS spent FROM c)
SELECT row_id, user_id, date, amount, budget_id, budget, spent, CASE WHEN isfinite(budget) AND budget > 0 THEN budget - spent END AS remaining FROM s
