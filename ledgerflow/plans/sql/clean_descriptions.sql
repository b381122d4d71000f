-- reads: ledger
SELECT id, description FROM rewritten
