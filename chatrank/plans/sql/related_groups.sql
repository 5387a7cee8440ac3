-- Listed groups by the writers they share, at 2025-02-09 12:00:00.
WITH wrote AS (
  SELECT DISTINCT m.group_id, m.user_id
  FROM messages m JOIN supergroups g USING (group_id)
  WHERE m.user_id IS NOT NULL AND m.message_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00'
    AND g.bot_inside AND (g.banned_until IS NULL OR g.banned_until < TIMESTAMPTZ '2025-02-09 12:00:00+00')
), sizes AS (SELECT group_id, count(*) AS size FROM wrote GROUP BY group_id
), pairs AS (
  SELECT a.group_id, b.group_id AS related_id, count(*) AS n_shared
  FROM wrote a JOIN wrote b ON a.user_id = b.user_id AND a.group_id <> b.group_id
  GROUP BY ALL
), scored AS (
  SELECT p.*, p.n_shared / (a.size + b.size - p.n_shared)::DOUBLE AS similarity
  FROM pairs p JOIN sizes a ON a.group_id = p.group_id JOIN sizes b ON b.group_id = p.related_id
)
SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY similarity DESC, related_id)::INTEGER AS place
FROM scored QUALIFY place <= 10
