WITH d AS (SELECT DISTINCT * FROM alerts), a AS (SELECT *, NOT archived AND NOT acknowledged AS act FROM d)
SELECT user_id, count(*) FILTER (WHERE act) AS total_active,
  count(*) FILTER (WHERE act AND severity = 'critical') AS critical, count(*) FILTER (WHERE act AND severity = 'warning') AS warning,
  count(*) FILTER (WHERE act AND severity = 'info') AS info, count(*) FILTER (WHERE act AND type = 'budget') AS budget,
  count(*) FILTER (WHERE act AND type = 'anomaly') AS anomaly, count(*) FILTER (WHERE act AND type = 'category') AS category,
  count(*) FILTER (WHERE act AND type = 'daily_summary') AS daily_summary, max(timestamp) FILTER (WHERE act) AS last_alert_time,
  0.7 AS budget_warning, 0.9 AS budget_critical, 0.6 AS anomaly_threshold, 0.8 AS category_threshold
FROM a GROUP BY user_id
