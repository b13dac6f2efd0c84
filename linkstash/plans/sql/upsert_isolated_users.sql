-- The log keyed by (user_id, url): the last operation decides whether a row exists.
WITH e AS (
  SELECT DISTINCT ON (seq) seq, user_id, op, url, coalesce(title, '') AS title,
         coalesce(description, '') AS description, coalesce(tags, '') AS tags,
         coalesce(private = 'on', false) AS private, coalesce(readlater = 'on', false) AS readlater,
         edited_at
  FROM edits WHERE op IN ('upsert', 'delete') AND coalesce(url, '') <> ''
), k AS (
  SELECT user_id, url, max(seq) FILTER (WHERE op = 'delete') AS last_del,
         arg_max(op, seq) AS last_op FROM e GROUP BY user_id, url
), lu AS (
  SELECT user_id, url, arg_max(title, seq) AS title, arg_max(description, seq) AS description,
         arg_max(tags, seq) AS tags, arg_max(private, seq) AS private,
         arg_max(readlater, seq) AS readlater, arg_max(edited_at, seq) AS updated
  FROM e WHERE op = 'upsert' GROUP BY user_id, url
), fc AS (
  SELECT e.user_id, e.url, min(e.seq) AS seq, arg_min(e.edited_at, e.seq) AS created
  FROM e JOIN k ON k.user_id = e.user_id AND k.url = e.url
  WHERE e.op = 'upsert' AND (k.last_del IS NULL OR e.seq > k.last_del)
  GROUP BY e.user_id, e.url
), live AS (
  SELECT CASE WHEN k.last_del IS NULL AND b.id IS NOT NULL THEN b.id
              ELSE (SELECT max(id) FROM bookmarks) + fc.seq END AS id,
         k.user_id, k.url, lu.title, lu.description, lu.tags, lu.private, lu.readlater,
         CASE WHEN k.last_del IS NULL AND b.id IS NOT NULL THEN b.created ELSE fc.created END AS created,
         lu.updated
  FROM k JOIN lu ON lu.user_id = k.user_id AND lu.url = k.url
  LEFT JOIN fc ON fc.user_id = k.user_id AND fc.url = k.url
  LEFT JOIN bookmarks b ON b.user_id = k.user_id AND b.url = k.url
  WHERE k.last_op = 'upsert'
)
SELECT b.id, b.user_id, b.url, b.title, b.description, b.tags, b.private, b.readlater, b.created, b.updated
FROM bookmarks b
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.user_id = b.user_id AND k.url = b.url)
UNION ALL
SELECT CAST(id AS BIGINT), user_id, url, title, description, tags, private, readlater,
       CAST(created AS BIGINT), CAST(updated AS BIGINT) FROM live
