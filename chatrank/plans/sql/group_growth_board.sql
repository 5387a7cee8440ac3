-- Member growth from the snapshot at or before 2025-02-02 12:00 UTC to the one at or before 2025-02-09 12:00 UTC,
-- ranked per region among eligible groups with both snapshots.
WITH m AS (
  SELECT * FROM members
  WHERE group_id IS NOT NULL AND amount IS NOT NULL AND updated_date IS NOT NULL AND updated_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00'
), n AS (
  SELECT group_id, amount FROM (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY updated_date DESC, amount DESC) AS rn FROM m) WHERE rn = 1
), o AS (
  SELECT group_id, amount FROM (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY updated_date DESC, amount DESC) AS rn
                                FROM m WHERE updated_date <= TIMESTAMPTZ '2025-02-02 12:00:00+00') WHERE rn = 1
), g AS (
  SELECT n.group_id, n.amount AS members_now, o.amount AS members_before, n.amount - o.amount AS growth
  FROM n JOIN o USING (group_id)
)
SELECT g.group_id, s.lang, g.members_now, g.members_before, g.growth,
       CAST(rank() OVER (PARTITION BY s.lang ORDER BY g.growth DESC) AS INTEGER) AS rank
FROM g JOIN supergroups s USING (group_id)
WHERE coalesce(s.bot_inside, false) AND (s.banned_until IS NULL OR s.banned_until < TIMESTAMPTZ '2025-02-09 12:00:00+00')
