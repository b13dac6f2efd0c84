-- Every poll of a known feed with the items of that feed.
WITH owners AS (SELECT feed_id, min(id) AS user_id FROM users WHERE feed_id IS NOT NULL GROUP BY feed_id)
SELECT p.poll_id, o.user_id, r.id AS read_later_id,
       b.url || '#' || CAST(coalesce(r.retrieval_time, 0) AS VARCHAR) AS item_id
FROM feed_polls p JOIN owners o ON o.feed_id = p.feed_id
JOIN read_later r ON r.user_id = o.user_id AND r.retrieval_status = 0
JOIN bookmarks b ON b.id = r.bookmark_id
