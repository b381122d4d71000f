-- reads: ledger
SELECT user_id, date::date AS day, sum(amount::decimal(24,6))::double AS total, count(*) AS n
FROM ledger GROUP BY user_id, date::date
