-- Key, NOT NULL, unique URL and foreign-key violations, one row per table, rule and value.
WITH v AS (
  SELECT 'users' AS "table", 'primary_key' AS rule, CAST(id AS VARCHAR) AS value FROM users
    WHERE id IN (SELECT id FROM users GROUP BY id HAVING count(*) > 1) OR id IS NULL
  UNION ALL SELECT 'bookmarks', 'primary_key', CAST(id AS VARCHAR) FROM bookmarks
    WHERE id IN (SELECT id FROM bookmarks GROUP BY id HAVING count(*) > 1) OR id IS NULL
  UNION ALL SELECT 'read_later', 'primary_key', CAST(id AS VARCHAR) FROM read_later
    WHERE id IN (SELECT id FROM read_later GROUP BY id HAVING count(*) > 1) OR id IS NULL
  UNION ALL SELECT 'bookmarks', 'unique_url', url FROM bookmarks
    WHERE url IN (SELECT url FROM bookmarks GROUP BY url HAVING count(*) > 1)
  UNION ALL SELECT 'users', 'not_null:username', CAST(id AS VARCHAR) FROM users WHERE username IS NULL
  UNION ALL SELECT 'users', 'not_null:last_update', CAST(id AS VARCHAR) FROM users WHERE last_update IS NULL
  UNION ALL SELECT 'bookmarks', 'not_null:user_id', CAST(id AS VARCHAR) FROM bookmarks WHERE user_id IS NULL
  UNION ALL SELECT 'bookmarks', 'not_null:url', CAST(id AS VARCHAR) FROM bookmarks WHERE url IS NULL
  UNION ALL SELECT 'bookmarks', 'not_null:private', CAST(id AS VARCHAR) FROM bookmarks WHERE private IS NULL
  UNION ALL SELECT 'bookmarks', 'not_null:readlater', CAST(id AS VARCHAR) FROM bookmarks WHERE readlater IS NULL
  UNION ALL SELECT 'bookmarks', 'not_null:created', CAST(id AS VARCHAR) FROM bookmarks WHERE created IS NULL
  UNION ALL SELECT 'bookmarks', 'not_null:updated', CAST(id AS VARCHAR) FROM bookmarks WHERE updated IS NULL
  UNION ALL SELECT 'read_later', 'not_null:user_id', CAST(id AS VARCHAR) FROM read_later WHERE user_id IS NULL
  UNION ALL SELECT 'read_later', 'not_null:bookmark_id', CAST(id AS VARCHAR) FROM read_later WHERE bookmark_id IS NULL
  UNION ALL SELECT 'read_later', 'not_null:retrieval_attempt_count', CAST(id AS VARCHAR) FROM read_later WHERE retrieval_attempt_count IS NULL
  UNION ALL SELECT 'read_later', 'not_null:retrieval_status', CAST(id AS VARCHAR) FROM read_later WHERE retrieval_status IS NULL
  UNION ALL SELECT 'bookmarks', 'foreign_key:user_id', CAST(user_id AS VARCHAR) FROM bookmarks
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'read_later', 'foreign_key:user_id', CAST(user_id AS VARCHAR) FROM read_later
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'read_later', 'foreign_key:bookmark_id', CAST(bookmark_id AS VARCHAR) FROM read_later
    WHERE bookmark_id IS NOT NULL AND bookmark_id NOT IN (SELECT id FROM bookmarks WHERE id IS NOT NULL)
)
SELECT "table", rule, value, count(*) AS "rows" FROM v GROUP BY "table", rule, value
