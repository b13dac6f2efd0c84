-- Each poll mapped to the lowest user id holding exactly its feed id.
WITH owners AS (SELECT feed_id, min(id) AS user_id FROM users WHERE feed_id IS NOT NULL GROUP BY feed_id)
SELECT p.poll_id, p.feed_id, o.user_id, o.user_id IS NOT NULL AS found
FROM feed_polls p LEFT JOIN owners o ON o.feed_id = p.feed_id
