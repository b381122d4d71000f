WITH k AS (SELECT id, user_id, amount FROM expenses
           WHERE isfinite(amount) AND amount > 0 AND date <= TIMESTAMP '2025-12-31 23:59:59'),
q AS (SELECT user_id, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM k GROUP BY user_id)
SELECT id, user_id, amount, q1, q3, amount < q1 - 3 * (q3 - q1) OR amount > q3 + 3 * (q3 - q1) AS is_outlier
FROM k JOIN q USING (user_id)
