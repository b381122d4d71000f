WITH ws AS (SELECT '[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]' AS c),
u AS (SELECT DISTINCT * FROM new_entries),
s AS (SELECT u.*, regexp_replace(u.date, '^' || ws.c || '+|' || ws.c || '+$', '', 'g') AS ds FROM u, ws),
p AS (SELECT *, CASE
  WHEN regexp_full_match(ds, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(ds, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(ds, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(ds, '%Y-%m-%dT%H:%M:%S')
  WHEN regexp_full_match(ds, '\d{4}-\d{2}-\d{2}') THEN try_strptime(ds, '%Y-%m-%d')
  WHEN regexp_full_match(ds, '\d{2}-\d{2}-\d{4}') THEN try_strptime(ds, '%d-%m-%Y')
  WHEN regexp_full_match(ds, '\d{2}/\d{2}/\d{4}') THEN coalesce(try_strptime(ds, '%m/%d/%Y'), try_strptime(ds, '%d/%m/%Y'))
  WHEN regexp_full_match(ds, '\d{4}/\d{2}/\d{2}') THEN try_strptime(ds, '%Y/%m/%d') END AS pd FROM s),
v AS (SELECT *, lower(description) AS l FROM p WHERE isfinite(amount) AND amount > 0 AND description IS NOT NULL AND description <> '' AND pd IS NOT NULL),
acc AS (SELECT entry_id, user_id, pd AS date, amount, description,
  CASE WHEN category IS NULL OR category = '' OR category = 'Other' THEN coalesce(CASE
      WHEN regexp_matches(l, 'food|restaurant|meal|lunch|dinner|breakfast|cafe|pizza|burger|grocery|supermarket|mcdonalds|kfc|starbucks|dominos') THEN 'Food'
      WHEN regexp_matches(l, 'uber|taxi|bus|train|flight|petrol|fuel|parking|toll|ola|metro|auto') THEN 'Travel'
      WHEN regexp_matches(l, 'movie|cinema|netflix|game|concert|show|spotify|amazon prime|youtube') THEN 'Entertainment'
      WHEN regexp_matches(l, 'amazon|flipkart|clothes|shirt|shoes|electronics|mobile|laptop|shopping') THEN 'Shopping'
      WHEN regexp_matches(l, 'doctor|hospital|medicine|pharmacy|medical|health|clinic|dentist') THEN 'Healthcare'
      WHEN regexp_matches(l, 'electricity|water|gas|internet|phone|broadband|utility|bill') THEN 'Bills'
      WHEN regexp_matches(l, 'course|book|education|school|university|training|learning') THEN 'Education'
      ELSE 'Other' END, 'Other') ELSE category END AS category,
  CASE WHEN category IS NULL OR category = '' OR category = 'Other' THEN 'predicted' ELSE 'given' END AS category_source FROM v)
SELECT * FROM acc
