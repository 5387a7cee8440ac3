-- Bot-added supergroup updates, rejected while the group's ban has not ended.
SELECT u.seq, u.chat_id, u.ts, coalesce(s.banned_until >= u.ts, false) AS rejected
FROM (SELECT DISTINCT * FROM updates) u LEFT JOIN supergroups s ON s.group_id = u.chat_id
WHERE u.chat_type = 'supergroup' AND coalesce(list_contains(u.new_member_ids, 999000001), false)
