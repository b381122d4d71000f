WITH b AS (SELECT request_id, user_id, received_at, body::JSON AS j FROM api_requests
           WHERE route = '/api/budget/set' AND json_valid(body)),
ws AS (SELECT '[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]' AS c),
v AS (SELECT request_id, user_id, received_at, received_at::date AS d,
        json_extract(j, '$.budget')::DOUBLE AS amount,
        coalesce(lower(regexp_replace(CASE WHEN json_type(j, '$.period') = 'VARCHAR' THEN json_extract_string(j, '$.period') END,
                                      '^' || ws.c || '+|' || ws.c || '+$', '', 'g')), 'monthly') AS period
      FROM b, ws WHERE json_type(j, '$.budget') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_extract(j, '$.budget')::DOUBLE > 0),
n AS (SELECT request_id AS id, user_id, amount, period,
        CASE WHEN period = 'monthly' THEN date_trunc('month', d)::date WHEN period = 'weekly' THEN (d - (isodow(d) - 1)::INTEGER)
             ELSE date_trunc('year', d)::date END AS start_date,
        CASE WHEN period = 'monthly' THEN last_day(d) WHEN period = 'weekly' THEN (d - (isodow(d) - 1)::INTEGER + 6)
             ELSE make_date(year(d), 12, 31) END AS end_date,
        received_at AS created_at FROM v),
newest AS (SELECT user_id, arg_max(id, (created_at, id)) AS keep FROM n GROUP BY user_id)
SELECT b.id, b.user_id, b.amount, b.period, b.start_date, b.end_date,
  CASE WHEN newest.user_id IS NOT NULL THEN false ELSE b.is_active END AS is_active, b.created_at
FROM budgets b LEFT JOIN newest USING (user_id)
UNION ALL
SELECT n.id, n.user_id, n.amount, n.period, n.start_date, n.end_date, n.id = newest.keep, n.created_at
FROM n JOIN newest USING (user_id)
