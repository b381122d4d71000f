WITH e AS (SELECT id, lower(description) AS l FROM expenses), k AS (SELECT id, coalesce(CASE
      WHEN regexp_matches(l, 'food|restaurant|meal|lunch|dinner|breakfast|cafe|pizza|burger|grocery|supermarket|mcdonalds|kfc|starbucks|dominos') THEN 'Food'
      WHEN regexp_matches(l, 'uber|taxi|bus|train|flight|petrol|fuel|parking|toll|ola|metro|auto') THEN 'Travel'
      WHEN regexp_matches(l, 'movie|cinema|netflix|game|concert|show|spotify|amazon prime|youtube') THEN 'Entertainment'
      WHEN regexp_matches(l, 'amazon|flipkart|clothes|shirt|shoes|electronics|mobile|laptop|shopping') THEN 'Shopping'
      WHEN regexp_matches(l, 'doctor|hospital|medicine|pharmacy|medical|health|clinic|dentist') THEN 'Healthcare'
      WHEN regexp_matches(l, 'electricity|water|gas|internet|phone|broadband|utility|bill') THEN 'Bills'
      WHEN regexp_matches(l, 'course|book|education|school|university|training|learning') THEN 'Education'
      ELSE 'Other' END, 'Other') AS category FROM e)
SELECT id, category, CASE WHEN category = 'Other' THEN 0.3 ELSE 0.6 END AS confidence FROM k
