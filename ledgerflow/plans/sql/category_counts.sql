-- reads: ledger
SELECT user_id, category, count(*) AS n FROM ledger GROUP BY user_id, category
