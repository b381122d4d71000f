SELECT id, user_id, type, severity, title, message,
  CASE WHEN microsecond(timestamp) % 1000000 = 0 THEN strftime(timestamp, '%Y-%m-%dT%H:%M:%S')
       ELSE strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f') END AS timestamp, data, acknowledged, archived
FROM (SELECT DISTINCT * FROM alerts)
