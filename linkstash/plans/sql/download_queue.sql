-- The twenty lowest-id archive rows without content, with attempts left and a bookmark.
SELECT CAST(row_number() OVER (ORDER BY r.id) AS INTEGER) AS rank, r.id, r.bookmark_id,
       r.user_id, b.url, r.retrieval_attempt_count
FROM read_later r JOIN bookmarks b ON b.id = r.bookmark_id
WHERE r.content IS NULL AND r.retrieval_attempt_count < 3
ORDER BY r.id
LIMIT 20
