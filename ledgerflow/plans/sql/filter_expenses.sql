SELECT id, user_id, date, amount, description, category, is_anomaly FROM expenses
