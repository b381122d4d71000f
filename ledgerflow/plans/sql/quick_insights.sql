-- reads: ledger
, bif AS (SELECT user_id, arg_max(amount, id) AS budget FROM budgets
        WHERE is_active AND DATE '2025-12-31' BETWEEN start_date AND end_date GROUP BY user_id),
summ AS (SELECT user_id, count(*) AS n, sum(amount::decimal(24,6))::double AS total, min(date) AS first_date,
           max(date) AS last_date, count(DISTINCT date::date) AS active_days,
           CAST(floor(epoch(max(date) - min(date)) / 86400) AS BIGINT) AS span_days FROM ledger GROUP BY user_id)
, r(cat, lo, hi) AS (VALUES ('food', 20, 1500), ('travel', 10, 2000), ('entertainment', 50, 3000),
    ('shopping', 100, 5000), ('healthcare', 50, 15000), ('bills', 200, 6000), ('education', 500, 25000)),
fl AS (SELECT l.user_id, count(*) FILTER (WHERE l.amount < r.lo OR l.amount > r.hi) AS anomaly_count
       FROM ledger l LEFT JOIN r ON lower(l.category) = r.cat GROUP BY l.user_id),
c AS (SELECT user_id, category, sum(amount::decimal(24,6))::double AS t FROM ledger GROUP BY 1, 2),
top AS (SELECT user_id, arg_min(category, (-t, category)) AS top_category FROM c GROUP BY user_id)
SELECT user_id, floor(total * 100 + 0.5 + 1e-6) / 100 AS total_spent, floor(total / n * 100 + 0.5 + 1e-6) / 100 AS average_expense,
  n AS transactions, top_category, span_days + 1 AS days_covered,
  floor(100 * total / budget * 10 + 0.5 + 1e-6) / 10 AS budget_utilization,
  floor((budget - total) * 100 + 0.5 + 1e-6) / 100 AS remaining_budget, anomaly_count,
  floor(100.0 * anomaly_count / n * 10 + 0.5 + 1e-6) / 10 AS anomaly_rate
FROM summ JOIN fl USING (user_id) JOIN top USING (user_id) LEFT JOIN bif USING (user_id)
