-- Archive rows feeds draw from (status 0 or attempts used up), with their bookmark URL.
SELECT r.id, r.user_id, b.url, coalesce(r.title, '') AS title, coalesce(r.byline, '') AS byline,
       coalesce(r.content, '') AS content, coalesce(r.content_type, '') AS content_type,
       coalesce(r.retrieval_time, 0) AS retrieval_time, r.retrieval_status, r.retrieval_attempt_count
FROM read_later r JOIN bookmarks b ON b.id = r.bookmark_id
WHERE r.retrieval_status = 0 OR r.retrieval_attempt_count >= 3
