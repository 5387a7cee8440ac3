-- Groups and users the bot can no longer reach, among those with a stored row.
WITH u AS (SELECT DISTINCT * FROM updates), g AS (
  SELECT entity_id AS id FROM chat_outcomes
  WHERE (source = 'poll' AND status IN ('unauthorized', 'not_found')) OR (source = 'group_digest' AND status = 'unauthorized')
  UNION
  SELECT chat_id FROM u WHERE chat_type = 'supergroup' AND (chat_username IS NULL OR chat_username = '')
  UNION
  SELECT u.chat_id FROM u JOIN supergroups s ON s.group_id = u.chat_id
  WHERE u.chat_type = 'supergroup' AND coalesce(list_contains(u.new_member_ids, 999000001), false) AND s.banned_until >= u.ts
)
SELECT id, 'group' AS kind FROM g WHERE id IN (SELECT group_id FROM supergroups)
UNION ALL
SELECT DISTINCT entity_id, 'user' FROM chat_outcomes
WHERE source = 'user_digest' AND status = 'blocked' AND entity_id IN (SELECT user_id FROM users)
