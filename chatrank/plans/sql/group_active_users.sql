-- Distinct senders per group over the trailing 7 days.
SELECT group_id, count(DISTINCT user_id) AS n_users
FROM messages
WHERE message_date > TIMESTAMPTZ '2025-02-02 12:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00'
GROUP BY group_id
