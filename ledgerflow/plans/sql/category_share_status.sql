-- reads: ledger
, c AS (SELECT user_id, category, sum(amount::decimal(24,6))::double AS total, count(*) AS n,
          coalesce(stddev_samp(amount), 0) AS stddev FROM ledger GROUP BY user_id, category),
p AS (SELECT *, total / n AS mean, 100 * total / sum(total::decimal(24,6)) OVER (PARTITION BY user_id)::double AS percent,
        CASE category WHEN 'Bills' THEN 40 WHEN 'Food' THEN 25 WHEN 'Shopping' THEN 15 WHEN 'Healthcare' THEN 20
          WHEN 'Travel' THEN 10 WHEN 'Entertainment' THEN 10 WHEN 'Other' THEN 10 ELSE 20 END::double AS "limit"
      FROM c)
SELECT user_id, category, total, mean, n, stddev, percent, "limit",
  CASE WHEN percent <= "limit" THEN 'good' WHEN percent <= 1.5 * "limit" THEN 'warning' ELSE 'alert' END AS status,
  CASE WHEN percent <= "limit" THEN 'maintain' WHEN percent <= 1.5 * "limit" THEN 'monitor' ELSE 'reduce' END AS action
FROM p
