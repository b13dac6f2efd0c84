-- Bookmarks holding the first search token and none of the other distinct tokens.
WITH req AS (
  SELECT request_id, user_id,
         regexp_extract_all(strip_accents(lower(coalesce(search, ''))), '[\p{L}\p{N}\p{Co}]+') AS toks
  FROM list_requests
), multi AS (
  SELECT request_id, user_id, toks[1] AS first_term, toks FROM req
  WHERE len(list_distinct(toks)) >= 2
), excluded AS (
  SELECT DISTINCT request_id, user_id, t AS term
  FROM (SELECT request_id, user_id, first_term, unnest(toks) AS t FROM multi)
  WHERE t <> first_term
), bt AS (
  SELECT DISTINCT id, user_id, unnest(regexp_extract_all(strip_accents(lower(
           coalesce(url, '') || ' ' || coalesce(title, '') || ' ' || coalesce(description, '')
           || ' ' || coalesce(tags, ''))), '[\p{L}\p{N}\p{Co}]+')) AS term
  FROM bookmarks
), inc AS (
  SELECT DISTINCT m.request_id, bt.id
  FROM multi m JOIN bt ON m.user_id = bt.user_id AND m.first_term = bt.term
), exc AS (
  SELECT DISTINCT x.request_id, bt.id
  FROM excluded x JOIN bt ON x.user_id = bt.user_id AND x.term = bt.term
)
SELECT request_id, id FROM inc
EXCEPT
SELECT request_id, id FROM exc
