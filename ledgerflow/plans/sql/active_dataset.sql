WITH c AS (SELECT user_id, arg_max({'id': id, 'name': name, 'filename': filename, 'upload_date': upload_date}, id) AS d
           FROM datasets WHERE is_active GROUP BY user_id)
SELECT u.id AS user_id, c.d.id AS dataset_id, c.d.name AS name, c.d.filename AS filename, c.d.upload_date AS upload_date
FROM users u LEFT JOIN c ON c.user_id = u.id
