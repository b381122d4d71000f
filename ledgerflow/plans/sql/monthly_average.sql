-- reads: ledger
, m AS (SELECT user_id, month(date) AS mo, sum(amount::decimal(24,6))::double AS s FROM ledger GROUP BY 1, 2)
SELECT user_id, sum(s::decimal(24,6))::double / count(s) AS monthly_average, count(*) AS months FROM m GROUP BY user_id
