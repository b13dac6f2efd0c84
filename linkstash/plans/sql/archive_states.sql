-- State of every archive row, whether it is queued and whether it shows in the feed.
SELECT id, user_id,
       CASE WHEN content IS NOT NULL THEN 'done'
            WHEN retrieval_attempt_count >= 3 THEN 'exhausted'
            WHEN retrieval_status = 1 THEN 'retrying' ELSE 'pending' END AS state,
       content IS NULL AND retrieval_attempt_count < 3 AS queued,
       retrieval_status = 0 AS in_feed
FROM read_later
