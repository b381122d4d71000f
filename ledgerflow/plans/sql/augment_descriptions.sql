WITH w AS (SELECT *, regexp_extract_all(coalesce(description, ''), '[^\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS words FROM phrases)
SELECT phrase_id, 0 AS variant, description, category FROM w
UNION ALL
SELECT phrase_id, 1, array_to_string(words[1:3], ' '), category FROM w WHERE len(words) > 2
