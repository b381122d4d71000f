SELECT id, user_id, type, severity, title, message, timestamp, data, acknowledged, archived OR acknowledged AS archived
FROM (SELECT DISTINCT * FROM alerts)
