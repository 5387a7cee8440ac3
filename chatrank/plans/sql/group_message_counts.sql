-- Messages per group in the calendar week of 2025-02-09 12:00 UTC.
SELECT group_id, count(*) AS n_messages
FROM messages
WHERE message_date > TIMESTAMPTZ '2025-02-03 00:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00'
GROUP BY group_id
