-- New group messages from the feed: first (ts, seq) per (msg_id, chat_id), not yet stored.
WITH rejected AS (
  SELECT u.seq FROM (SELECT DISTINCT * FROM updates) u JOIN supergroups s ON s.group_id = u.chat_id
  WHERE u.chat_type = 'supergroup' AND coalesce(list_contains(u.new_member_ids, 999000001), false) AND s.banned_until >= u.ts
), c AS (
  SELECT * FROM (SELECT DISTINCT * FROM updates)
  WHERE chat_type = 'supergroup' AND chat_username IS NOT NULL AND chat_username <> '' AND command IS NULL
    AND seq NOT IN (SELECT seq FROM rejected)
), w AS (
  SELECT *, row_number() OVER (PARTITION BY msg_id, chat_id ORDER BY ts, seq) AS rn FROM c
)
SELECT msg_id, chat_id AS group_id, user_id, ts AS message_date FROM w
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM messages m WHERE m.msg_id = w.msg_id AND m.group_id = w.chat_id)
