-- Next users_ref after the feed's dimension updates.
WITH rejected AS (
  SELECT u.seq FROM (SELECT DISTINCT * FROM updates) u JOIN supergroups s ON s.group_id = u.chat_id
  WHERE u.chat_type = 'supergroup' AND coalesce(list_contains(u.new_member_ids, 999000001), false) AND s.banned_until >= u.ts
), dims AS (
  SELECT * FROM (SELECT DISTINCT * FROM updates)
  WHERE chat_type = 'supergroup' AND chat_username IS NOT NULL AND chat_username <> ''
    AND seq NOT IN (SELECT seq FROM rejected)
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, seq DESC) AS rn
                 FROM dims WHERE user_id IS NOT NULL) WHERE rn = 1
), lang AS (
  SELECT user_id, language_code FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, seq DESC) AS rn
    FROM dims WHERE user_id IS NOT NULL AND language_code IS NOT NULL) WHERE rn = 1
)
SELECT coalesce(r.user_id, l.user_id) AS user_id,
       CASE WHEN l.user_id IS NOT NULL THEN l.first_name ELSE r.name END AS name,
       CASE WHEN l.user_id IS NOT NULL THEN l.last_name ELSE r.last_name END AS last_name,
       CASE WHEN l.user_id IS NOT NULL THEN l.username ELSE r.username END AS username,
       coalesce(g.language_code, r.tg_lang) AS tg_lang,
       CASE WHEN l.user_id IS NOT NULL THEN l.ts ELSE r.message_date END AS message_date
FROM users_ref r FULL JOIN latest l ON r.user_id = l.user_id
LEFT JOIN lang g ON g.user_id = coalesce(r.user_id, l.user_id)
