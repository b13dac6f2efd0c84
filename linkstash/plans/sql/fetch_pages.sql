-- Every open archive row fetched once as its next attempt from the stored web answers.
WITH q AS (
  SELECT r.id, b.url, r.retrieval_attempt_count + 1 AS attempt,
         lower(regexp_extract(b.url, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) IN ('http', 'https') AS allowed
  FROM read_later r JOIN bookmarks b ON b.id = r.bookmark_id
  WHERE r.content IS NULL AND r.retrieval_attempt_count < 3
), a AS (SELECT DISTINCT ON (url, attempt) * FROM web_pages)
SELECT q.id, q.url, CAST(q.attempt AS INTEGER) AS attempt,
       (a.url IS NOT NULL AND a.error IS NULL) AS ok,
       CASE WHEN a.url IS NOT NULL AND a.error IS NULL THEN a.http_status END AS http_status,
       CASE WHEN a.url IS NOT NULL AND a.error IS NULL THEN a.content_type END AS content_type,
       CASE WHEN a.url IS NOT NULL AND a.error IS NULL THEN a.body[1:2097152] END AS body,
       CASE WHEN NOT q.allowed THEN 'unsupported protocol scheme'
            WHEN a.url IS NULL THEN 'no response'
            WHEN a.error IS NOT NULL THEN coalesce(nullif(a.error, ''), 'transport error') END AS error
FROM q LEFT JOIN a ON q.allowed AND a.url = q.url AND a.attempt = q.attempt
