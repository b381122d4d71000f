-- reads: ledger
, d AS (SELECT user_id, date::date AS day, sum(amount::decimal(24,6))::double AS total FROM ledger GROUP BY 1, 2),
a AS (SELECT user_id, count(*) AS days, stddev_samp(total) / (sum(total::decimal(24,6))::double / count(total)) AS cv FROM d GROUP BY user_id)
SELECT user_id, days, CASE WHEN days >= 3 THEN cv END AS cv,
  CASE WHEN days < 3 THEN 'insufficient_data' WHEN cv < 0.3 THEN 'very_consistent'
       WHEN cv < 0.6 THEN 'moderately_consistent' WHEN cv < 1 THEN 'variable' ELSE 'highly_variable' END AS label
FROM a
