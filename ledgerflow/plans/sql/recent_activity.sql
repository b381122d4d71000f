-- reads: ledger
, l AS (SELECT *, max(date) OVER (PARTITION BY user_id) AS latest FROM ledger)
SELECT user_id, count(*) FILTER (WHERE date > latest - INTERVAL 7 DAY) AS n,
  coalesce(sum(amount::decimal(24,6)) FILTER (WHERE date > latest - INTERVAL 7 DAY), 0)::double AS total,
  coalesce(sum(amount::decimal(24,6)) FILTER (WHERE date > latest - INTERVAL 7 DAY), 0)::double / 7 AS daily_average
FROM l GROUP BY user_id
