-- Active-users board over the trailing 7 days.
WITH counts AS (
  SELECT group_id, count(DISTINCT user_id) AS n_users FROM messages
  WHERE message_date > TIMESTAMPTZ '2025-02-02 12:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00'
  GROUP BY group_id
)
SELECT c.group_id, s.lang, c.n_users, rank() OVER (PARTITION BY s.lang ORDER BY c.n_users DESC) AS rank
FROM counts c JOIN supergroups s USING (group_id)
WHERE coalesce(s.bot_inside, false) AND (s.banned_until IS NULL OR s.banned_until < TIMESTAMPTZ '2025-02-09 12:00:00+00')
