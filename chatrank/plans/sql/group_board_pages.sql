-- Pages of ten of the weekly sender board of every group that a private request names by its handle.
WITH asked AS (
  SELECT max(g.group_id) AS group_id
  FROM (SELECT DISTINCT * FROM updates) u
  JOIN supergroups_ref g
    ON lower(g.username) = lower(CASE WHEN starts_with(command_arg, '@') THEN replace(command_arg, '@', '') ELSE command_arg END)
  WHERE chat_type = 'private' AND command = 'groupleaderboard'
  GROUP BY seq HAVING count(*) = 1
), sent AS (
  SELECT group_id, user_id, count(*) AS n_messages FROM messages
  WHERE user_id IS NOT NULL AND group_id IN (SELECT group_id FROM asked)
    AND message_date > TIMESTAMPTZ '2025-02-03 00:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00'
  GROUP BY group_id, user_id
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY group_id ORDER BY n_messages DESC) AS rank, count(*) OVER (PARTITION BY group_id) AS n FROM sent
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY rank, user_id) AS position FROM ranked
)
SELECT group_id, p.user_id, n_messages, rank, position, CAST(ceil(position / 10.0) AS INT) AS page, CAST(ceil(n / 10.0) AS INT) AS n_pages,
       coalesce('@' || username, name, CAST(p.user_id AS VARCHAR)) AS display
FROM placed p LEFT JOIN users_ref r ON r.user_id = p.user_id
