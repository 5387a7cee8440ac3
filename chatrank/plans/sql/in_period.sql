-- Messages labelled with the week, trailing and prior periods of 2025-02-09 12:00 UTC.
SELECT * FROM (
  SELECT msg_id, group_id, user_id, message_date,
         coalesce(message_date > TIMESTAMPTZ '2025-02-03 00:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00', false) AS in_week,
         coalesce(message_date > TIMESTAMPTZ '2025-02-02 12:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00', false) AS in_trailing,
         coalesce(message_date >= TIMESTAMPTZ '2025-01-26 12:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-02 12:00:00+00', false) AS in_prior
  FROM messages
) WHERE in_week OR in_trailing OR in_prior
