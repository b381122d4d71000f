-- reads: ledger
, c AS (SELECT user_id, category, sum(amount::decimal(24,6))::double AS total, count(*) AS n
        FROM ledger GROUP BY user_id, category)
SELECT user_id, category, total, n, 100 * total / sum(total::decimal(24,6)) OVER (PARTITION BY user_id)::double AS percent,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY total DESC, category) AS INTEGER) AS rank
FROM c
