-- Members board at 2025-02-09 12:00 UTC.
WITH snap AS (
  SELECT group_id, amount, updated_date FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY updated_date DESC, amount DESC) AS rn
    FROM members
    WHERE group_id IS NOT NULL AND amount IS NOT NULL AND updated_date IS NOT NULL
      AND updated_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00'
  ) WHERE rn = 1
)
SELECT n.group_id, s.lang, n.amount, n.updated_date, rank() OVER (PARTITION BY s.lang ORDER BY n.amount DESC) AS rank
FROM snap n JOIN supergroups s USING (group_id)
WHERE coalesce(s.bot_inside, false) AND (s.banned_until IS NULL OR s.banned_until < TIMESTAMPTZ '2025-02-09 12:00:00+00')
