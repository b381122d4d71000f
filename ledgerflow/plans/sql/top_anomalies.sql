-- reads: ledger
, f AS (SELECT *, 0.7 AS confidence FROM ledger WHERE amount < 10 OR amount > 10000),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(confidence, 3) DESC, amount DESC, position) AS rk,
        count(*) OVER (PARTITION BY user_id) AS flagged_count,
        count(*) FILTER (WHERE confidence > 0.1) OVER (PARTITION BY user_id) AS high_confidence_count FROM f)
SELECT user_id, CAST(rk AS INTEGER) AS rank, row_id, date, amount, description, category, confidence,
  flagged_count, high_confidence_count FROM r WHERE rk <= 10
