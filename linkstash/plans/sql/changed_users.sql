-- Conditional requests of known users: changed when last_update differs from the value seen.
SELECT r.request_id, r.user_id, u.last_update, u.last_update <> r.if_modified_since AS changed
FROM list_requests r JOIN users u ON u.id = r.user_id
WHERE r.if_modified_since IS NOT NULL
