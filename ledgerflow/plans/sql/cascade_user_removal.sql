WITH removed AS (SELECT id FROM users WHERE last_active < TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 365 DAY)
SELECT 'users' AS table_name, id, id AS user_id FROM users WHERE id NOT IN (SELECT id FROM removed)
UNION ALL SELECT 'expenses', id, user_id FROM expenses WHERE user_id NOT IN (SELECT id FROM removed)
UNION ALL SELECT 'budgets', id, user_id FROM budgets WHERE user_id NOT IN (SELECT id FROM removed)
UNION ALL SELECT 'datasets', id, user_id FROM datasets WHERE user_id NOT IN (SELECT id FROM removed)
