-- Groups with the bot inside whose last stored message is before 2025-02-07 00:00 UTC.
SELECT m.group_id, max(m.message_date) AS last_message
FROM messages m WHERE m.group_id IN (SELECT group_id FROM supergroups WHERE coalesce(bot_inside, false))
GROUP BY m.group_id HAVING max(m.message_date) < TIMESTAMPTZ '2025-02-07 00:00:00+00'
