-- reads: ledger
, r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date DESC, row_id) AS rk FROM ledger)
SELECT user_id, row_id, CAST(rk AS INTEGER) AS rank, date, amount, description, category FROM r WHERE rk <= 5
