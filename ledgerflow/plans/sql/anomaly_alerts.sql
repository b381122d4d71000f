-- reads: ledger
, l AS (SELECT *, max(date) OVER (PARTITION BY user_id) AS latest FROM ledger),
f AS (SELECT * FROM l WHERE date > latest - INTERVAL 7 DAY AND (amount < 10 OR amount > 10000))
SELECT user_id, 'warning' AS severity, count(*) AS count, sum(amount::decimal(24,6))::double AS total_amount,
  count(*) = 1 AS single, list_sort(list(row_id)) AS row_ids
FROM f GROUP BY user_id
