-- reads: ledger
, w AS (SELECT user_id, weekofyear(date) AS wk, sum(amount::decimal(24,6))::double AS s FROM ledger GROUP BY 1, 2)
SELECT user_id, sum(s::decimal(24,6))::double / count(s) AS weekly_average, count(*) AS weeks FROM w GROUP BY user_id
