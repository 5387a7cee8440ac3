-- Weekly counts and regional ranks over all stored messages; weeks run (Monday 00:00, next Monday 00:00] UTC;
-- eligibility at 2025-02-10 00:00 UTC.
WITH c AS (
  SELECT timezone('UTC', date_trunc('week', timezone('UTC', message_date) - INTERVAL 1 MICROSECOND)) AS week_start,
         group_id, count(*) AS n_messages
  FROM messages WHERE message_date IS NOT NULL AND group_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT c.week_start, c.group_id, s.lang, c.n_messages,
       CAST(rank() OVER (PARTITION BY c.week_start, s.lang ORDER BY c.n_messages DESC) AS INTEGER) AS rank
FROM c JOIN supergroups s USING (group_id)
WHERE coalesce(s.bot_inside, false) AND (s.banned_until IS NULL OR s.banned_until < TIMESTAMPTZ '2025-02-10 00:00:00+00')
