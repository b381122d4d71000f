-- reads: ledger
, wd AS (SELECT user_id, category, isodow(date) - 1 AS wd, count(*) AS c FROM ledger GROUP BY 1, 2, 3),
m AS (SELECT user_id, category, CAST(arg_min(wd, (-c, wd)) AS INTEGER) AS mode_weekday FROM wd GROUP BY 1, 2),
a AS (SELECT user_id, category, sum(amount::decimal(24,6))::double / count(amount) AS mean, stddev_samp(amount) AS stddev, count(*) AS n,
        sum(amount::decimal(24,6))::double AS t FROM ledger GROUP BY 1, 2)
SELECT user_id, category, mean, stddev, n, mode_weekday, t / sum(t::decimal(24,6)) OVER (PARTITION BY user_id)::double AS share
FROM a JOIN m USING (user_id, category)
