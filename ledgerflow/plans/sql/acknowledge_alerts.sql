WITH log AS (SELECT DISTINCT * FROM alerts),
reached AS (
  SELECT DISTINCT l.id, l.user_id, l.timestamp FROM log l JOIN alert_acks a
    ON a.user_id = l.user_id AND NOT l.archived AND l.timestamp <= a.acked_at
  WHERE a.alert_id IS NULL
     OR (a.alert_id = l.id AND l.timestamp = (SELECT min(x.timestamp) FROM log x WHERE x.user_id = a.user_id
                                               AND x.id = a.alert_id AND NOT x.archived AND x.timestamp <= a.acked_at)))
SELECT l.id, l.user_id, l.type, l.severity, l.title, l.message, l.timestamp, l.data,
  l.acknowledged OR r.id IS NOT NULL AS acknowledged, l.archived OR l.acknowledged OR r.id IS NOT NULL AS archived
FROM log l LEFT JOIN reached r ON r.id = l.id AND r.user_id = l.user_id AND r.timestamp = l.timestamp AND NOT l.archived
