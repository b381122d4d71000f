WITH log AS (SELECT DISTINCT * FROM alerts WHERE timestamp <= TIMESTAMP '2025-12-31 23:59:59'),
pairs AS (
  SELECT a.ack_id, a.alert_id, a.acked_at, l.user_id, l.id, l.timestamp, min(l.timestamp) OVER (PARTITION BY a.ack_id, l.id) AS earliest
  FROM log l JOIN (SELECT DISTINCT * FROM alert_acks) a ON a.user_id = l.user_id AND NOT (l.acknowledged OR l.archived)
    AND a.acked_at BETWEEN l.timestamp AND l.timestamp + INTERVAL 30 DAY
  WHERE a.acked_at <= TIMESTAMP '2025-12-31 23:59:59'),
reached AS (
  SELECT user_id, id, timestamp, min(acked_at) AS acked_at FROM pairs
  WHERE alert_id IS NULL OR (alert_id = id AND timestamp = earliest) GROUP BY ALL),
known AS (
  SELECT l.*, r.acked_at, CASE WHEN l.acknowledged OR l.archived THEN 'closed' WHEN r.acked_at IS NOT NULL THEN 'acknowledged'
    WHEN l.timestamp + INTERVAL 30 DAY < TIMESTAMP '2025-12-31 23:59:59' THEN 'expired' ELSE 'active' END AS status
  FROM log l LEFT JOIN reached r USING (user_id, id, timestamp))
SELECT id, user_id, type, severity, timestamp, status,
  CASE status WHEN 'acknowledged' THEN acked_at WHEN 'expired' THEN timestamp + INTERVAL 30 DAY END AS closed_at
FROM known
