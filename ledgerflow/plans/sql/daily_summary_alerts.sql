-- reads: ledger
, bif AS (SELECT user_id, arg_max(amount, id) AS budget FROM budgets
        WHERE is_active AND DATE '2025-12-31' BETWEEN start_date AND end_date GROUP BY user_id),
summ AS (SELECT user_id, count(*) AS n, sum(amount::decimal(24,6))::double AS total, min(date) AS first_date,
           max(date) AS last_date, count(DISTINCT date::date) AS active_days,
           CAST(floor(epoch(max(date) - min(date)) / 86400) AS BIGINT) AS span_days FROM ledger GROUP BY user_id)
, t AS (SELECT user_id, category, sum(amount::decimal(24,6))::double AS s, count(*) AS c FROM ledger
        WHERE date::date = DATE '2025-12-31' GROUP BY 1, 2),
tu AS (SELECT user_id, sum(s) AS today_total, sum(c) AS today_count, arg_min(category, (-s, category)) AS top_category,
         arg_min(s, (-s, category)) AS top_category_amount FROM t GROUP BY user_id),
j AS (SELECT tu.*, summ.total / (summ.span_days + 1) AS daily_average, bif.budget - summ.total AS remaining
      FROM tu JOIN summ USING (user_id) LEFT JOIN bif USING (user_id))
SELECT user_id, DATE '2025-12-31' AS day, today_total, CAST(today_count AS BIGINT) AS today_count, daily_average,
  top_category, top_category_amount, remaining, today_total / daily_average AS comparison,
  CASE WHEN today_total > 1.5 * daily_average THEN 'high' WHEN today_total < 0.5 * daily_average THEN 'light' ELSE 'normal' END AS tone,
  CASE WHEN today_total > 1.5 * daily_average THEN 'warning' ELSE 'info' END AS severity
FROM j
