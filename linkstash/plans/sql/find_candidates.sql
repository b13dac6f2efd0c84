-- Read-later bookmarks created after the six-month cutoff with no archive row.
SELECT b.id AS bookmark_id, b.user_id, b.url, b.created
FROM bookmarks b
WHERE b.readlater AND b.created > 1719792000
  AND NOT EXISTS (SELECT 1 FROM read_later r WHERE r.bookmark_id = b.id)
