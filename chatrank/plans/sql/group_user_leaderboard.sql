-- Senders ranked inside each group by calendar-week messages, with names.
WITH c AS (
  SELECT group_id, user_id, count(*) AS n_messages FROM messages
  WHERE message_date > TIMESTAMPTZ '2025-02-03 00:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00'
  GROUP BY group_id, user_id
)
SELECT c.group_id, c.user_id, c.n_messages,
       CAST(rank() OVER (PARTITION BY c.group_id ORDER BY c.n_messages DESC) AS INTEGER) AS rank,
       r.name, r.last_name, r.username
FROM c LEFT JOIN users_ref r USING (user_id)
