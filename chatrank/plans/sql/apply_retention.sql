-- Messages kept by the one-month retention at 2025-02-10 00:00 UTC.
SELECT * FROM messages WHERE message_date IS NULL OR message_date >= TIMESTAMPTZ '2025-01-10 00:00:00+00'
