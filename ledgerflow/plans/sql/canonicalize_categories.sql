-- reads: ledger
SELECT raw_category, category FROM label_map
