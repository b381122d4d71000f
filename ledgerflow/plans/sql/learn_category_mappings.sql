-- reads: ledger
, c AS (SELECT trim(regexp_replace(lower(description), '[^a-z0-9]+', ' ', 'g')) AS description_pattern, category, count(*) AS k
        FROM ledger WHERE category <> 'Other' AND description <> 'Unknown Expense' GROUP BY 1, 2),
r AS (SELECT *, sum(k) OVER (PARTITION BY description_pattern) AS n,
        row_number() OVER (PARTITION BY description_pattern ORDER BY k DESC, category) AS place FROM c WHERE description_pattern <> '')
SELECT description_pattern, category, k / n AS confidence, n::bigint AS n FROM r WHERE place = 1
