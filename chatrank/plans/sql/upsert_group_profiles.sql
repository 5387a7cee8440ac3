-- Next supergroups_ref after the feed's dimension updates: the latest update per group wins.
WITH rejected AS (
  SELECT u.seq FROM (SELECT DISTINCT * FROM updates) u JOIN supergroups s ON s.group_id = u.chat_id
  WHERE u.chat_type = 'supergroup' AND coalesce(list_contains(u.new_member_ids, 999000001), false) AND s.banned_until >= u.ts
), dims AS (
  SELECT * FROM (SELECT DISTINCT * FROM updates)
  WHERE chat_type = 'supergroup' AND chat_username IS NOT NULL AND chat_username <> ''
    AND seq NOT IN (SELECT seq FROM rejected)
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY chat_id ORDER BY ts DESC, seq DESC) AS rn FROM dims) WHERE rn = 1
)
SELECT coalesce(r.group_id, l.chat_id) AS group_id,
       CASE WHEN l.chat_id IS NOT NULL THEN l.chat_title ELSE r.title END AS title,
       CASE WHEN l.chat_id IS NOT NULL THEN l.chat_username ELSE r.username END AS username,
       CASE WHEN l.chat_id IS NOT NULL THEN l.ts ELSE r.message_date END AS message_date
FROM supergroups_ref r FULL JOIN latest l ON r.group_id = l.chat_id
