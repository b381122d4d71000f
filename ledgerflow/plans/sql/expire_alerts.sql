SELECT id, user_id, type, severity, title, message, timestamp, data, acknowledged,
  archived OR timestamp < TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 30 DAY AS archived
FROM (SELECT DISTINCT * FROM alerts)
