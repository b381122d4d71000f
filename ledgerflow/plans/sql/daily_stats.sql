-- reads: ledger
, d AS (SELECT user_id, date::date AS day, sum(amount::decimal(24,6))::double AS total FROM ledger GROUP BY 1, 2)
SELECT user_id, sum(total::decimal(24,6))::double / count(total) AS mean, quantile_cont(total, 0.5) AS median, coalesce(stddev_samp(total), 0) AS stddev,
  arg_min(day, (-total, day)) AS highest_day, max(total) AS highest_total,
  arg_min(day, (total, day)) AS lowest_day, min(total) AS lowest_total
FROM d GROUP BY user_id
