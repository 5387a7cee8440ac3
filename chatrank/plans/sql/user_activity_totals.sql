-- Messages and distinct groups per sender in the calendar week.
SELECT user_id, count(*) AS n_messages, count(DISTINCT group_id) AS n_groups
FROM messages
WHERE user_id IS NOT NULL
  AND message_date > TIMESTAMPTZ '2025-02-03 00:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00'
GROUP BY user_id
