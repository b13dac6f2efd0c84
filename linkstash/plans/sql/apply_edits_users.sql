-- Users after the log: last_update from the user's accepted upsert with the highest seq.
WITH e AS (SELECT DISTINCT ON (seq) * FROM edits),
last AS (
  SELECT user_id, arg_max(edited_at, seq) AS touched FROM e
  WHERE op = 'upsert' AND coalesce(url, '') <> '' GROUP BY user_id
)
SELECT u.id, u.username, CAST(coalesce(l.touched, u.last_update) AS BIGINT) AS last_update, u.feed_id
FROM users u LEFT JOIN last l ON l.user_id = u.id
