-- Bookmarks of the request's user holding every distinct search term, counted per request.
WITH req AS (
  SELECT request_id, user_id,
         regexp_extract_all(strip_accents(lower(coalesce(search, ''))), '[\p{L}\p{N}\p{Co}]+') AS toks
  FROM list_requests
), rt AS (
  SELECT DISTINCT request_id, user_id, unnest(toks) AS term FROM req WHERE len(toks) > 0
), nt AS (
  SELECT request_id, count(*) AS n FROM rt GROUP BY request_id
), bt AS (
  SELECT DISTINCT id, user_id, unnest(regexp_extract_all(strip_accents(lower(
           coalesce(url, '') || ' ' || coalesce(title, '') || ' ' || coalesce(description, '')
           || ' ' || coalesce(tags, ''))), '[\p{L}\p{N}\p{Co}]+')) AS term
  FROM bookmarks
), hits AS (
  SELECT rt.request_id, bt.id, count(*) AS k
  FROM rt JOIN bt ON rt.user_id = bt.user_id AND rt.term = bt.term
  GROUP BY rt.request_id, bt.id
)
SELECT nt.request_id, CAST(count(h.id) AS BIGINT) AS matches
FROM nt LEFT JOIN hits h ON h.request_id = nt.request_id AND h.k = nt.n
GROUP BY nt.request_id
