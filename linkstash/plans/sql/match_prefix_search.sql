-- Every other token whole, and some token starting with the last search token.
WITH req AS (
  SELECT request_id, user_id,
         regexp_extract_all(strip_accents(lower(coalesce(search, ''))), '[\p{L}\p{N}\p{Co}]+') AS toks
  FROM list_requests
), pr AS (
  SELECT request_id, user_id, toks[len(toks)] AS prefix, toks[1:len(toks) - 1] AS whole
  FROM req WHERE len(toks) > 0
), wt AS (
  SELECT DISTINCT request_id, user_id, unnest(whole) AS term FROM pr
), nt AS (
  SELECT request_id, count(*) AS n FROM wt GROUP BY request_id
), bt AS (
  SELECT DISTINCT id, user_id, unnest(regexp_extract_all(strip_accents(lower(
           coalesce(url, '') || ' ' || coalesce(title, '') || ' ' || coalesce(description, '')
           || ' ' || coalesce(tags, ''))), '[\p{L}\p{N}\p{Co}]+')) AS term
  FROM bookmarks
), pref AS (
  SELECT DISTINCT pr.request_id, bt.id
  FROM pr JOIN bt ON pr.user_id = bt.user_id AND starts_with(bt.term, pr.prefix)
), whole_hits AS (
  SELECT wt.request_id, bt.id
  FROM wt JOIN bt ON wt.user_id = bt.user_id AND wt.term = bt.term
  GROUP BY wt.request_id, bt.id
  HAVING count(*) = (SELECT n FROM nt WHERE nt.request_id = wt.request_id)
)
SELECT p.request_id, p.id FROM pref p
WHERE NOT EXISTS (SELECT 1 FROM nt WHERE nt.request_id = p.request_id)
   OR EXISTS (SELECT 1 FROM whole_hits w WHERE w.request_id = p.request_id AND w.id = p.id)
