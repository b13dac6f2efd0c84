-- Every start position where a request's full token sequence occurs within one field.
WITH req AS (
  SELECT request_id, user_id,
         regexp_extract_all(strip_accents(lower(coalesce(search, ''))), '[\p{L}\p{N}\p{Co}]+') AS toks
  FROM list_requests
), rp AS (
  SELECT request_id, user_id, len(toks) AS n, unnest(toks) AS term,
         generate_subscripts(toks, 1) - 1 AS k
  FROM req WHERE len(toks) > 0
), f AS (
  SELECT id, user_id, 'url' AS field, url AS txt FROM bookmarks
  UNION ALL SELECT id, user_id, 'title', title FROM bookmarks
  UNION ALL SELECT id, user_id, 'description', description FROM bookmarks
  UNION ALL SELECT id, user_id, 'tags', tags FROM bookmarks
), t AS (
  SELECT id, user_id, field,
         regexp_extract_all(strip_accents(lower(txt)), '[\p{L}\p{N}\p{Co}]+') AS toks
  FROM f WHERE txt IS NOT NULL
), p AS (
  SELECT id, user_id, field, unnest(toks) AS term, generate_subscripts(toks, 1) - 1 AS pos
  FROM t WHERE len(toks) > 0
)
SELECT rp.request_id, p.id, p.field, CAST(p.pos - rp.k AS INTEGER) AS start,
       CAST(p.pos - rp.k + max(rp.n) - 1 AS INTEGER) AS "end"
FROM rp JOIN p ON rp.user_id = p.user_id AND rp.term = p.term
WHERE p.pos - rp.k >= 0
GROUP BY rp.request_id, p.id, p.field, p.pos - rp.k
HAVING count(*) = max(rp.n)
