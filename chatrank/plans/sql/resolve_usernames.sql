-- Handles of private rank and board requests resolved against group handles, ignoring case.
WITH r AS (
  SELECT seq, user_id, CASE WHEN starts_with(command_arg, '@') THEN replace(command_arg, '@', '') ELSE command_arg END AS handle
  FROM (SELECT DISTINCT * FROM updates)
  WHERE chat_type = 'private' AND command IN ('grouprank', 'groupleaderboard') AND command_arg IS NOT NULL
), m AS (
  SELECT r.seq, r.user_id, r.handle, count(g.group_id) AS n_matches, max(g.group_id) AS gid
  FROM r LEFT JOIN supergroups_ref g ON g.username IS NOT NULL AND lower(g.username) = lower(r.handle)
  GROUP BY r.seq, r.user_id, r.handle
)
SELECT seq, user_id, handle, n_matches,
       CASE WHEN n_matches = 1 THEN 'found' WHEN n_matches = 0 THEN 'unknown' ELSE 'ambiguous' END AS outcome,
       CASE WHEN n_matches = 1 THEN gid END AS group_id
FROM m
