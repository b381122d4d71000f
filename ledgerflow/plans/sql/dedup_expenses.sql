-- reads: ledger
SELECT id, user_id, date, amount, description FROM rewritten WHERE valid
QUALIFY row_number() OVER (PARTITION BY user_id, date, amount, description ORDER BY id) = 1
