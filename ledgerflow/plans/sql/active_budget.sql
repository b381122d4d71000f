WITH c AS (SELECT user_id, arg_max({'id': id, 'amount': amount, 'period': period, 's': start_date, 'e': end_date}, id) AS b
           FROM budgets WHERE is_active AND DATE '2025-12-31' BETWEEN start_date AND end_date GROUP BY user_id)
SELECT u.id AS user_id, c.b.id AS budget_id, c.b.amount AS amount, c.b.period AS period, c.b.s AS start_date, c.b.e AS end_date
FROM users u LEFT JOIN c ON c.user_id = u.id
