-- Pending archive rows for the candidates, numbered after the largest archive id.
SELECT CAST((SELECT coalesce(max(id), 0) FROM read_later)
            + row_number() OVER (ORDER BY b.id) AS BIGINT) AS id,
       b.user_id, b.id AS bookmark_id, 0 AS retrieval_attempt_count, 0 AS retrieval_status,
       CAST(NULL AS BIGINT) AS retrieval_time, CAST(NULL AS VARCHAR) AS title,
       CAST(NULL AS VARCHAR) AS byline, CAST(NULL AS VARCHAR) AS content,
       CAST(NULL AS VARCHAR) AS content_type
FROM bookmarks b
WHERE b.readlater AND b.created > 1719792000
  AND NOT EXISTS (SELECT 1 FROM read_later r WHERE r.bookmark_id = b.id)
