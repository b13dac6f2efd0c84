-- One row per folded token occurrence of the four text fields, with its position in the field.
WITH f AS (
  SELECT id, user_id, 'url' AS field, url AS txt FROM bookmarks
  UNION ALL SELECT id, user_id, 'title', title FROM bookmarks
  UNION ALL SELECT id, user_id, 'description', description FROM bookmarks
  UNION ALL SELECT id, user_id, 'tags', tags FROM bookmarks
), t AS (
  SELECT id, user_id, field,
         regexp_extract_all(strip_accents(lower(txt)), '[\p{L}\p{N}\p{Co}]+') AS toks
  FROM f WHERE txt IS NOT NULL
)
SELECT unnest(toks) AS term, id, user_id, field,
       CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos
FROM t WHERE len(toks) > 0
