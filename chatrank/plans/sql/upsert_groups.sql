-- Next supergroups after the feed's dimension updates.
WITH rejected AS (
  SELECT u.seq FROM (SELECT DISTINCT * FROM updates) u JOIN supergroups s ON s.group_id = u.chat_id
  WHERE u.chat_type = 'supergroup' AND coalesce(list_contains(u.new_member_ids, 999000001), false) AND s.banned_until >= u.ts
), dims AS (
  SELECT * FROM (SELECT DISTINCT * FROM updates)
  WHERE chat_type = 'supergroup' AND chat_username IS NOT NULL AND chat_username <> ''
    AND seq NOT IN (SELECT seq FROM rejected)
), seen AS (
  SELECT chat_id AS group_id, min(ts) AS first_ts, max(ts) AS last_ts FROM dims GROUP BY chat_id
)
SELECT coalesce(s.group_id, n.group_id) AS group_id, s.lang,
       CASE WHEN s.group_id IS NOT NULL THEN s.nsfw ELSE false END AS nsfw,
       CASE WHEN s.group_id IS NOT NULL THEN s.weekly_digest ELSE true END AS weekly_digest,
       CASE WHEN s.group_id IS NOT NULL THEN s.joined_the_bot ELSE n.first_ts END AS joined_the_bot,
       s.banned_on, s.banned_until, s.ban_reason,
       CASE WHEN n.group_id IS NOT NULL THEN true ELSE s.bot_inside END AS bot_inside,
       CASE WHEN n.group_id IS NOT NULL THEN n.last_ts ELSE s.last_date END AS last_date,
       s.category
FROM supergroups s FULL JOIN seen n ON s.group_id = n.group_id
