-- reads: ledger
SELECT row_id, user_id, date, amount, category, 0.7 AS confidence FROM ledger WHERE amount < 10 OR amount > 10000
