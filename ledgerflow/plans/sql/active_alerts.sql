WITH d AS (SELECT DISTINCT * FROM alerts WHERE NOT archived AND NOT acknowledged)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, id, message, type, severity, title, data NULLS FIRST) AS INTEGER) AS rank,
  id, type, severity, title, message, timestamp FROM d
