-- The add form of each capture: the capturing user's stored row for that exact URL, if any.
WITH stored AS (
  SELECT * FROM (SELECT b.*, row_number() OVER (PARTITION BY user_id, url ORDER BY id) AS rn
                 FROM bookmarks b) WHERE rn = 1
)
SELECT c.capture_id, s.id IS NOT NULL AS found, s.id AS bookmark_id,
       coalesce(c.url, '') AS url,
       CASE WHEN s.id IS NOT NULL THEN coalesce(s.title, '') ELSE coalesce(c.title, '') END AS title,
       CASE WHEN s.id IS NOT NULL THEN coalesce(s.description, '') ELSE coalesce(c.description, '') END AS description,
       CASE WHEN s.id IS NOT NULL THEN coalesce(s.tags, '') ELSE '' END AS tags,
       CASE WHEN s.id IS NOT NULL THEN s.private ELSE false END AS private,
       CASE WHEN s.id IS NOT NULL THEN s.readlater ELSE false END AS readlater
FROM captures c LEFT JOIN stored s
  ON c.url IS NOT NULL AND c.url <> '' AND s.user_id = c.user_id AND s.url = c.url
