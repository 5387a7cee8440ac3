-- Next supergroups after ban and unban commands.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY ts DESC, seq DESC) AS rn FROM ban_actions) WHERE rn = 1
), banned AS (SELECT DISTINCT group_id FROM ban_actions WHERE action = 'ban')
SELECT s.group_id, s.lang, s.nsfw, s.weekly_digest, s.joined_the_bot,
       CASE WHEN l.action = 'ban' THEN l.ts WHEN l.action = 'unban' THEN NULL ELSE s.banned_on END AS banned_on,
       CASE WHEN l.action = 'ban' THEN l.ts + l.days * INTERVAL 1 DAY WHEN l.action = 'unban' THEN NULL ELSE s.banned_until END AS banned_until,
       CASE WHEN l.action = 'ban' THEN l.reason WHEN l.action = 'unban' THEN NULL ELSE s.ban_reason END AS ban_reason,
       CASE WHEN b.group_id IS NOT NULL THEN false ELSE s.bot_inside END AS bot_inside,
       s.last_date, s.category
FROM supergroups s LEFT JOIN latest l USING (group_id) LEFT JOIN banned b USING (group_id)
