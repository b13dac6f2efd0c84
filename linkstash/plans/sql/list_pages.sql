-- The page of every plain listing request: 50 rows by (created, id), newest first.
WITH req AS (
  SELECT request_id, user_id, direction, "offset",
         regexp_extract_all(strip_accents(lower(coalesce(search, ''))), '[\p{L}\p{N}\p{Co}]+') AS toks,
         CASE WHEN regexp_full_match(coalesce(direction, ''), '[+-]?0+') THEN 0 ELSE 1 END AS dir
  FROM list_requests
), parsed AS (
  SELECT request_id, user_id, dir,
         CASE WHEN "offset" IS NULL OR "offset" = ''
                THEN CASE WHEN dir = 0 THEN 0 ELSE 9223372036854775807 END
              WHEN regexp_full_match("offset", '[+-]?[0-9]+')
                THEN coalesce(try_cast("offset" AS BIGINT),
                              CASE WHEN starts_with("offset", '-') THEN -9223372036854775808
                                   ELSE 9223372036854775807 END)
              ELSE 0 END AS off
  FROM req WHERE len(toks) = 0
), cand AS (
  SELECT p.request_id, p.dir, b.*,
         row_number() OVER (PARTITION BY p.request_id
                            ORDER BY CASE WHEN p.dir = 1 THEN -b.created ELSE b.created END,
                                     CASE WHEN p.dir = 1 THEN -b.id ELSE b.id END) AS rn
  FROM parsed p JOIN bookmarks b ON b.user_id = p.user_id
   AND ((p.dir = 1 AND b.created < p.off) OR (p.dir = 0 AND b.created > p.off))
), page AS (
  SELECT *, count(*) OVER (PARTITION BY request_id) AS page_rows FROM cand WHERE rn <= 50
)
SELECT request_id,
       CAST(CASE WHEN dir = 1 THEN rn ELSE page_rows - rn + 1 END AS INTEGER) AS rank,
       id, coalesce(url, '') AS url,
       CASE WHEN coalesce(title, '') <> '' THEN title ELSE coalesce(url, '') END AS label,
       coalesce(title, '') AS title, coalesce(description, '') AS description,
       coalesce(tags, '') AS tags, private, readlater, created,
       strftime(DATE '1970-01-01' + CAST(floor(created / 86400) AS INTEGER), '%Y-%m-%d') AS created_date
FROM page
