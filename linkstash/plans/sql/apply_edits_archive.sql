-- Archive rows whose bookmark was deleted by its stored owner at some point are removed.
WITH e AS (SELECT DISTINCT ON (seq) * FROM edits),
gone AS (
  SELECT DISTINCT b.id FROM bookmarks b
  JOIN e ON e.op = 'delete' AND e.url <> '' AND e.url = b.url AND e.user_id = b.user_id
)
SELECT * FROM read_later WHERE bookmark_id NOT IN (SELECT id FROM gone)
