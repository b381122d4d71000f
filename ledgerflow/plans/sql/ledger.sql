-- The analysis ledger: valid rows, cleaned text, standard categories, IQR flags, copies removed.
ws AS (SELECT '[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]' AS c),
kept AS (
  SELECT e.id, e.user_id, e.date, e.amount, e.category AS raw_category,
         regexp_replace(e.description, '^' || ws.c || '+|' || ws.c || '+$', '', 'g') AS d0,
         coalesce(isfinite(e.amount) AND e.amount > 0 AND e.date <= TIMESTAMP '2025-12-31 23:59:59', false) AS valid
  FROM expenses e, ws
),
brands(pat, rep, ord) AS (VALUES
  ('mcdonalds?(''s)?', 'McDonald''s', 1), ('uber', 'Uber', 2), ('amazon', 'Amazon', 3),
  ('netflix', 'Netflix', 4), ('starbucks?', 'Starbucks', 5), ('google', 'Google', 6),
  ('apple', 'Apple', 7), ('microsoft', 'Microsoft', 8)),
described AS (
  SELECT id, user_id, date, amount, raw_category, valid,
    CASE WHEN d0 IS NULL OR d0 IN ('', 'nan') THEN 'Unknown Expense' ELSE d0 END AS d1
  FROM kept
),
rewritten AS (
  SELECT id, user_id, date, amount, raw_category, valid,
    -- each rewrite runs twice: a match consumes the separator after it, which the next match needs
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(d1,
      '(?i)(^|[^\pL\pN_])mcdonalds?(''s)?([^\pL\pN_]|$)', '\1McDonald''s\3', 'g'),
      '(?i)(^|[^\pL\pN_])mcdonalds?(''s)?([^\pL\pN_]|$)', '\1McDonald''s\3', 'g'),
      '(?i)(^|[^\pL\pN_])uber([^\pL\pN_]|$)', '\1Uber\2', 'g'),
      '(?i)(^|[^\pL\pN_])uber([^\pL\pN_]|$)', '\1Uber\2', 'g'),
      '(?i)(^|[^\pL\pN_])amazon([^\pL\pN_]|$)', '\1Amazon\2', 'g'),
      '(?i)(^|[^\pL\pN_])amazon([^\pL\pN_]|$)', '\1Amazon\2', 'g'),
      '(?i)(^|[^\pL\pN_])netflix([^\pL\pN_]|$)', '\1Netflix\2', 'g'),
      '(?i)(^|[^\pL\pN_])netflix([^\pL\pN_]|$)', '\1Netflix\2', 'g'),
      '(?i)(^|[^\pL\pN_])starbucks?([^\pL\pN_]|$)', '\1Starbucks\2', 'g'),
      '(?i)(^|[^\pL\pN_])starbucks?([^\pL\pN_]|$)', '\1Starbucks\2', 'g'),
      '(?i)(^|[^\pL\pN_])google([^\pL\pN_]|$)', '\1Google\2', 'g'),
      '(?i)(^|[^\pL\pN_])google([^\pL\pN_]|$)', '\1Google\2', 'g'),
      '(?i)(^|[^\pL\pN_])apple([^\pL\pN_]|$)', '\1Apple\2', 'g'),
      '(?i)(^|[^\pL\pN_])apple([^\pL\pN_]|$)', '\1Apple\2', 'g'),
      '(?i)(^|[^\pL\pN_])microsoft([^\pL\pN_]|$)', '\1Microsoft\2', 'g'),
      '(?i)(^|[^\pL\pN_])microsoft([^\pL\pN_]|$)', '\1Microsoft\2', 'g') AS description
  FROM described
),
labels AS (
  SELECT raw_category, lower(regexp_replace(raw_category, '^' || ws.c || '+|' || ws.c || '+$', '', 'g')) AS c0
  FROM (SELECT DISTINCT category AS raw_category FROM expenses), ws
),
label_map AS (
  SELECT raw_category,
    CASE
      WHEN c0 IS NULL THEN 'Other'
      WHEN contains(c0, 'food & dining') OR contains(c0, 'food & drink') OR contains(c0, 'restaurants')
        OR contains(c0, 'groceries') OR contains(c0, 'dining') THEN 'Food'
      WHEN contains(c0, 'transportation') OR contains(c0, 'gas & fuel') OR contains(c0, 'public transportation')
        OR contains(c0, 'taxi') OR contains(c0, 'flight') THEN 'Travel'
      WHEN contains(c0, 'entertainment & recreation') OR contains(c0, 'movies') OR contains(c0, 'music')
        OR contains(c0, 'games') THEN 'Entertainment'
      WHEN contains(c0, 'shopping & retail') OR contains(c0, 'clothing') OR contains(c0, 'electronics')
        OR contains(c0, 'online shopping') THEN 'Shopping'
      WHEN contains(c0, 'medical') OR contains(c0, 'health') OR contains(c0, 'doctor')
        OR contains(c0, 'pharmacy') THEN 'Healthcare'
      WHEN contains(c0, 'utilities') OR contains(c0, 'phone') OR contains(c0, 'internet')
        OR contains(c0, 'electricity') THEN 'Bills'
      WHEN contains(c0, 'learning') OR contains(c0, 'books') OR contains(c0, 'course')
        OR contains(c0, 'training') THEN 'Education'
      WHEN c0 IN ('food', 'travel', 'entertainment', 'shopping', 'healthcare', 'bills', 'education', 'other')
        THEN upper(c0[1]) || c0[2:]
      ELSE 'Other' END AS category
  FROM labels
),
categorized AS (
  SELECT r.id, r.user_id, r.date, r.amount, r.description, m.category
  FROM rewritten r JOIN label_map m ON r.raw_category IS NOT DISTINCT FROM m.raw_category
  WHERE r.valid
),
quartiles AS (
  SELECT user_id, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
  FROM categorized GROUP BY user_id
),
flagged AS (
  SELECT c.*, (c.amount < q.q1 - 3 * (q.q3 - q.q1) OR c.amount > q.q3 + 3 * (q.q3 - q.q1)) AS is_outlier
  FROM categorized c JOIN quartiles q USING (user_id)
),
deduped AS (
  SELECT * FROM flagged
  QUALIFY row_number() OVER (PARTITION BY user_id, date, amount, description ORDER BY id) = 1
),
ledger AS (
  SELECT user_id, id AS row_id, date, amount, description, category, is_outlier,
         row_number() OVER (PARTITION BY user_id ORDER BY date, id) - 1 AS position
  FROM deduped
)
