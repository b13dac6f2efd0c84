-- Navigation state of every request's page (plain listing or all-terms search).
WITH req AS (
  SELECT request_id, user_id, "offset",
         list_distinct(regexp_extract_all(strip_accents(lower(coalesce(search, ''))),
                                          '[\p{L}\p{N}\p{Co}]+')) AS terms,
         CASE WHEN regexp_full_match(coalesce(direction, ''), '[+-]?0+') THEN 0 ELSE 1 END AS dir
  FROM list_requests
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
  SELECT p.request_id, b.created,
         row_number() OVER (PARTITION BY p.request_id
                            ORDER BY CASE WHEN p.dir = 1 THEN -b.created ELSE b.created END,
                                     CASE WHEN p.dir = 1 THEN -b.id ELSE b.id END) AS rn
  FROM parsed p JOIN bt b ON b.user_id = p.user_id
   AND ((p.dir = 1 AND b.created < p.off) OR (p.dir = 0 AND b.created > p.off))
   AND list_has_all(b.terms, p.terms)
), agg AS (
  SELECT request_id, count(*) FILTER (WHERE rn <= 50) AS page_rows,
         count(*) FILTER (WHERE rn <= 51) = 51 AS more,
         max(created) FILTER (WHERE rn <= 50) AS newest,
         min(created) FILTER (WHERE rn <= 50) AS oldest
  FROM cand GROUP BY request_id
)
SELECT p.request_id, CAST(p.dir AS INTEGER) AS direction, CAST(p.off AS BIGINT) AS "offset",
       CAST(coalesce(a.page_rows, 0) AS INTEGER) AS "rows",
       NOT (p.off = 9223372036854775807 OR (p.dir = 0 AND NOT coalesce(a.more, false))) AS has_left,
       NOT (p.off = 0 OR (p.dir = 1 AND NOT coalesce(a.more, false))) AS has_right,
       CAST(coalesce(a.newest, 0) AS BIGINT) AS left_offset,
       CAST(CASE WHEN coalesce(a.page_rows, 0) = 50 THEN a.oldest ELSE 9223372036854775807 END AS BIGINT) AS right_offset
FROM parsed p LEFT JOIN agg a ON a.request_id = p.request_id
