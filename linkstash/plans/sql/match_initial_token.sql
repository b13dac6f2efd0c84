-- Some field's first token is the first search token; the other distinct tokens occur anywhere.
WITH req AS (
  SELECT request_id, user_id,
         regexp_extract_all(strip_accents(lower(coalesce(search, ''))), '[\p{L}\p{N}\p{Co}]+') AS toks
  FROM list_requests
), r AS (
  SELECT request_id, user_id, toks[1] AS first_term, toks FROM req WHERE len(toks) > 0
), rest AS (
  SELECT DISTINCT request_id, user_id, t AS term
  FROM (SELECT request_id, user_id, first_term, unnest(toks) AS t FROM r) WHERE t <> first_term
), nt AS (
  SELECT request_id, count(*) AS n FROM rest GROUP BY request_id
), f AS (
  SELECT id, user_id, url AS txt FROM bookmarks
  UNION ALL SELECT id, user_id, title FROM bookmarks
  UNION ALL SELECT id, user_id, description FROM bookmarks
  UNION ALL SELECT id, user_id, tags FROM bookmarks
), firsts AS (
  SELECT DISTINCT id, user_id,
         regexp_extract_all(strip_accents(lower(txt)), '[\p{L}\p{N}\p{Co}]+')[1] AS term
  FROM f WHERE txt IS NOT NULL
), bt AS (
  SELECT DISTINCT id, user_id, unnest(regexp_extract_all(strip_accents(lower(
           coalesce(url, '') || ' ' || coalesce(title, '') || ' ' || coalesce(description, '')
           || ' ' || coalesce(tags, ''))), '[\p{L}\p{N}\p{Co}]+')) AS term
  FROM bookmarks
), init AS (
  SELECT DISTINCT r.request_id, firsts.id
  FROM r JOIN firsts ON r.user_id = firsts.user_id AND r.first_term = firsts.term
), rest_hits AS (
  SELECT rest.request_id, bt.id
  FROM rest JOIN bt ON rest.user_id = bt.user_id AND rest.term = bt.term
  GROUP BY rest.request_id, bt.id
  HAVING count(*) = (SELECT n FROM nt WHERE nt.request_id = rest.request_id)
)
SELECT i.request_id, i.id FROM init i
WHERE NOT EXISTS (SELECT 1 FROM nt WHERE nt.request_id = i.request_id)
   OR EXISTS (SELECT 1 FROM rest_hits w WHERE w.request_id = i.request_id AND w.id = i.id)
