-- reads: ledger
, a AS (SELECT user_id, sum(CASE WHEN isodow(date) >= 6 THEN amount END::decimal(24,6))::double / count(CASE WHEN isodow(date) >= 6 THEN amount END) AS weekend_mean,
          sum(CASE WHEN isodow(date) < 6 THEN amount END::decimal(24,6))::double / count(CASE WHEN isodow(date) < 6 THEN amount END) AS weekday_mean FROM ledger GROUP BY user_id)
SELECT user_id, weekend_mean, weekday_mean,
  CASE WHEN weekend_mean IS NULL OR weekday_mean IS NULL THEN 'insufficient_data'
       WHEN weekend_mean > 1.2 * weekday_mean THEN 'higher_on_weekends'
       WHEN weekday_mean > 1.2 * weekend_mean THEN 'higher_on_weekdays' ELSE 'similar' END AS label
FROM a
