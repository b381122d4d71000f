-- reads: ledger
, o AS (SELECT user_id, dayname(date) AS day_name, sum(amount::decimal(24,6))::double AS s FROM ledger GROUP BY 1, 2),
g AS (SELECT u.user_id, d.day_name FROM (SELECT DISTINCT user_id FROM ledger) u,
      (VALUES ('Monday'), ('Tuesday'), ('Wednesday'), ('Thursday'), ('Friday'), ('Saturday'), ('Sunday')) d(day_name)),
f AS (SELECT g.user_id, g.day_name, o.s, floor(coalesce(o.s, 0) * 100 + 0.5 + 1e-6) / 100 AS total
      FROM g LEFT JOIN o USING (user_id, day_name)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY (s IS NULL), total DESC, day_name) AS hi,
             row_number() OVER (PARTITION BY user_id ORDER BY (s IS NULL), total, day_name) AS lo FROM f)
SELECT user_id, day_name, total, (s IS NOT NULL AND hi = 1) AS is_highest, (s IS NOT NULL AND lo = 1) AS is_lowest FROM r
