-- reads: ledger
SELECT user_id, row_id, date, amount,
  sum(amount::decimal(24,6)) OVER (PARTITION BY user_id ORDER BY date, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::double AS running_total
FROM ledger
