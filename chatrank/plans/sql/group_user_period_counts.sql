-- Counts by group and sender in the week, trailing and prior periods.
SELECT group_id, user_id,
       count(*) FILTER (WHERE message_date > TIMESTAMPTZ '2025-02-03 00:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00') AS n_week,
       count(*) FILTER (WHERE message_date > TIMESTAMPTZ '2025-02-02 12:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00') AS n_trailing,
       count(*) FILTER (WHERE message_date >= TIMESTAMPTZ '2025-01-26 12:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-02 12:00:00+00') AS n_prior
FROM messages
WHERE message_date >= TIMESTAMPTZ '2025-01-26 12:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00'
GROUP BY group_id, user_id
