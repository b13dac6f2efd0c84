-- Archive rows whose read-later bookmark is older than the cutoff.
SELECT r.id, r.bookmark_id, r.user_id, r.retrieval_status
FROM read_later r
WHERE r.bookmark_id IN (SELECT id FROM bookmarks WHERE readlater AND created < 1719792000)
