-- reads: ledger
SELECT * FROM ledger
