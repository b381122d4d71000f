WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date DESC, id DESC) - 1 AS idx FROM expenses)
SELECT user_id, id, idx, date, amount, description, category FROM r WHERE idx < 20
