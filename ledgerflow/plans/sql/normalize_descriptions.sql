WITH n AS (SELECT phrase_id, trim(regexp_replace(lower(coalesce(description, '')), '[^a-z0-9]+', ' ', 'g')) AS text, category FROM phrases)
SELECT * FROM n WHERE text <> ''
