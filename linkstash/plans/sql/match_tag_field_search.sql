-- Bookmarks whose tags field holds every distinct search term as a token.
WITH req AS (
  SELECT request_id, user_id,
         regexp_extract_all(strip_accents(lower(coalesce(search, ''))), '[\p{L}\p{N}\p{Co}]+') AS toks
  FROM list_requests
), rt AS (
  SELECT DISTINCT request_id, user_id, unnest(toks) AS term FROM req WHERE len(toks) > 0
), nt AS (
  SELECT request_id, count(*) AS n FROM rt GROUP BY request_id
), bt AS (
  SELECT DISTINCT id, user_id,
         unnest(regexp_extract_all(strip_accents(lower(tags)), '[\p{L}\p{N}\p{Co}]+')) AS term
  FROM bookmarks WHERE tags IS NOT NULL
)
SELECT rt.request_id, bt.id
FROM rt JOIN bt ON rt.user_id = bt.user_id AND rt.term = bt.term
GROUP BY rt.request_id, bt.id
HAVING count(*) = (SELECT n FROM nt WHERE nt.request_id = rt.request_id)
