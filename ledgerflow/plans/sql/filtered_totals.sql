-- reads: ledger
, a AS (SELECT user_id, count(*) AS n, sum(amount::decimal(24,6))::double AS total FROM ledger GROUP BY user_id)
SELECT u.id AS user_id, coalesce(n, 0) AS n, coalesce(total, 0) AS total, coalesce(total / n, 0) AS mean
FROM users u LEFT JOIN a ON a.user_id = u.id
