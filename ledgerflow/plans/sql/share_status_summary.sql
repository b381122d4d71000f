-- reads: ledger
, c AS (SELECT user_id, category, sum(amount::decimal(24,6))::double AS total FROM ledger GROUP BY user_id, category),
p AS (SELECT *, 100 * total / sum(total::decimal(24,6)) OVER (PARTITION BY user_id)::double AS pct,
        CASE category WHEN 'Bills' THEN 40 WHEN 'Food' THEN 25 WHEN 'Shopping' THEN 15 WHEN 'Healthcare' THEN 20
          WHEN 'Travel' THEN 10 WHEN 'Entertainment' THEN 10 WHEN 'Other' THEN 10 ELSE 20 END AS lim FROM c),
s AS (SELECT *, CASE WHEN pct <= lim THEN 'good' WHEN pct <= 1.5 * lim THEN 'warning' ELSE 'alert' END AS st FROM p),
g AS (SELECT user_id, count(*) FILTER (WHERE st = 'alert') AS alert_count, count(*) FILTER (WHERE st = 'warning') AS warning_count,
        count(*) FILTER (WHERE st = 'good') AS good_count,
        coalesce(string_agg(category, ', ' ORDER BY category) FILTER (WHERE st = 'alert'), '') AS alert_categories,
        coalesce(string_agg(category, ', ' ORDER BY category) FILTER (WHERE st = 'warning'), '') AS warning_categories,
        coalesce(string_agg(category, ', ' ORDER BY category) FILTER (WHERE st = 'good'), '') AS good_categories
      FROM s GROUP BY user_id),
u AS (SELECT user_id, count(*) AS n, sum(amount::decimal(24,6))::double AS total, min(date)::date AS first_day,
        max(date)::date AS last_day FROM ledger GROUP BY user_id)
SELECT * FROM g JOIN u USING (user_id)
