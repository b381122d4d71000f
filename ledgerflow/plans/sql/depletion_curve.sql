-- reads: ledger
, bif AS (SELECT user_id, arg_max(amount, id) AS budget FROM budgets
        WHERE is_active AND DATE '2025-12-31' BETWEEN start_date AND end_date GROUP BY user_id),
summ AS (SELECT user_id, count(*) AS n, sum(amount::decimal(24,6))::double AS total, min(date) AS first_date,
           max(date) AS last_date, count(DISTINCT date::date) AS active_days,
           CAST(floor(epoch(max(date) - min(date)) / 86400) AS BIGINT) AS span_days FROM ledger GROUP BY user_id)
SELECT user_id, CAST(d AS INTEGER) AS day, total + total / active_days * d AS predicted_cumulative,
  greatest(0, budget - (total + total / active_days * d)) AS remaining_budget
FROM summ JOIN bif USING (user_id), range(1, 15) t(d) WHERE budget - total > 0
