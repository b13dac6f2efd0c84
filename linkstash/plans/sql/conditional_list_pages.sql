-- The page of every request that is not answered "not modified".
WITH served AS (
  SELECT r.* FROM list_requests r LEFT JOIN users u ON u.id = r.user_id
  WHERE NOT (r.if_modified_since IS NOT NULL AND u.id IS NOT NULL
             AND r.if_modified_since = u.last_update)
), req AS (
  SELECT request_id, user_id, "offset",
         list_distinct(regexp_extract_all(strip_accents(lower(coalesce(search, ''))),
                                          '[\p{L}\p{N}\p{Co}]+')) AS terms,
         CASE WHEN regexp_full_match(coalesce(direction, ''), '[+-]?0+') THEN 0 ELSE 1 END AS dir
  FROM served
), parsed AS (
  SELECT request_id, user_id, dir, terms,
         CASE WHEN "offset" IS NULL OR "offset" = ''
                THEN CASE WHEN dir = 0 THEN 0 ELSE 9223372036854775807 END
              WHEN regexp_full_match("offset", '[+-]?[0-9]+')
                THEN coalesce(try_cast("offset" AS BIGINT),
                              CASE WHEN starts_with("offset", '-') THEN -9223372036854775808
                                   ELSE 9223372036854775807 END)
              ELSE 0 END AS off
  FROM req
), bt AS (
  SELECT id, user_id, created, list_distinct(regexp_extract_all(strip_accents(lower(
           coalesce(url, '') || ' ' || coalesce(title, '') || ' ' || coalesce(description, '')
           || ' ' || coalesce(tags, ''))), '[\p{L}\p{N}\p{Co}]+')) AS terms
  FROM bookmarks
), cand AS (
  SELECT p.request_id, p.dir, b.id, b.created,
         row_number() OVER (PARTITION BY p.request_id
                            ORDER BY CASE WHEN p.dir = 1 THEN -b.created ELSE b.created END,
                                     CASE WHEN p.dir = 1 THEN -b.id ELSE b.id END) AS rn
  FROM parsed p JOIN bt b ON b.user_id = p.user_id
   AND ((p.dir = 1 AND b.created < p.off) OR (p.dir = 0 AND b.created > p.off))
   AND list_has_all(b.terms, p.terms)
), page AS (
  SELECT *, count(*) OVER (PARTITION BY request_id) AS page_rows FROM cand WHERE rn <= 50
)
SELECT request_id, CAST(CASE WHEN dir = 1 THEN rn ELSE page_rows - rn + 1 END AS INTEGER) AS rank,
       id, created
FROM page
