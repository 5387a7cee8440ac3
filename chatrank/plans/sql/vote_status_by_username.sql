-- Private vote requests by handle: matched among groups with the bot inside, with the requester's vote.
WITH r AS (
  SELECT seq, user_id, CASE WHEN starts_with(command_arg, '@') THEN replace(command_arg, '@', '') ELSE command_arg END AS handle
  FROM (SELECT DISTINCT * FROM updates)
  WHERE chat_type = 'private' AND command = 'vote' AND command_arg IS NOT NULL
), g AS (
  SELECT f.group_id, f.title, f.username FROM supergroups_ref f JOIN supergroups s USING (group_id)
  WHERE coalesce(s.bot_inside, false) AND f.username IS NOT NULL
), m AS (
  SELECT r.seq, r.user_id, count(g.group_id) AS n, max(g.group_id) AS gid, max(g.title) AS title, max(g.username) AS username
  FROM r LEFT JOIN g ON lower(g.username) = lower(r.handle)
  GROUP BY r.seq, r.user_id
)
SELECT m.seq, m.user_id,
       CASE WHEN n = 1 THEN 'found' WHEN n = 0 THEN 'unknown' ELSE 'ambiguous' END AS outcome,
       CASE WHEN n = 1 THEN gid END AS group_id,
       CASE WHEN n = 1 THEN m.title END AS title,
       CASE WHEN n = 1 THEN m.username END AS username,
       v.vote, v.vote_date
FROM m LEFT JOIN votes v ON v.user_id = m.user_id AND v.group_id = (CASE WHEN n = 1 THEN gid END)
