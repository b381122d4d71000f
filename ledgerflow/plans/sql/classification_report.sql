WITH e AS (SELECT category AS truth, lower(description) AS l FROM phrases), tp AS (SELECT truth, coalesce(CASE
      WHEN regexp_matches(l, 'food|restaurant|meal|lunch|dinner|breakfast|cafe|pizza|burger|grocery|supermarket|mcdonalds|kfc|starbucks|dominos') THEN 'Food'
      WHEN regexp_matches(l, 'uber|taxi|bus|train|flight|petrol|fuel|parking|toll|ola|metro|auto') THEN 'Travel'
      WHEN regexp_matches(l, 'movie|cinema|netflix|game|concert|show|spotify|amazon prime|youtube') THEN 'Entertainment'
      WHEN regexp_matches(l, 'amazon|flipkart|clothes|shirt|shoes|electronics|mobile|laptop|shopping') THEN 'Shopping'
      WHEN regexp_matches(l, 'doctor|hospital|medicine|pharmacy|medical|health|clinic|dentist') THEN 'Healthcare'
      WHEN regexp_matches(l, 'electricity|water|gas|internet|phone|broadband|utility|bill') THEN 'Bills'
      WHEN regexp_matches(l, 'course|book|education|school|university|training|learning') THEN 'Education'
      ELSE 'Other' END, 'Other') AS prediction FROM e),
classes AS (SELECT truth AS class FROM tp UNION SELECT prediction FROM tp),
per AS (SELECT c.class, (SELECT count(*) FROM tp WHERE truth = c.class) AS support,
          (SELECT count(*) FROM tp WHERE prediction = c.class) AS npred,
          (SELECT count(*) FROM tp WHERE truth = c.class AND prediction = c.class) AS hit FROM classes c),
m AS (SELECT class, CASE WHEN npred > 0 THEN hit / npred ELSE 0 END AS precision,
        CASE WHEN support > 0 THEN hit / support ELSE 0 END AS recall, support, hit FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m)
SELECT class, precision::double AS precision, recall::double AS recall, f1::double AS f1, support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, sum(hit) / sum(support), sum(support) FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), sum(support) FROM f
