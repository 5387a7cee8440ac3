-- Page 1 of the 'en' messages board, no category, with badges and names.
WITH counts AS (
  SELECT group_id, count(*) AS n_messages FROM messages
  WHERE message_date > TIMESTAMPTZ '2025-02-03 00:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00'
  GROUP BY group_id
), board AS (
  SELECT c.group_id, s.lang, s.category, s.nsfw, s.joined_the_bot, c.n_messages,
         rank() OVER (PARTITION BY s.lang ORDER BY c.n_messages DESC) AS rank
  FROM counts c JOIN supergroups s USING (group_id)
  WHERE coalesce(s.bot_inside, false) AND (s.banned_until IS NULL OR s.banned_until < TIMESTAMPTZ '2025-02-09 12:00:00+00')
), filtered AS (
  SELECT *, row_number() OVER (ORDER BY rank, group_id) AS position,
         CAST(ceil(count(*) OVER () / 10.0) AS INTEGER) AS n_pages
  FROM board WHERE lang = 'en'
)
SELECT f.group_id, f.rank, CAST(f.position AS INTEGER) AS position, f.n_messages,
       coalesce(f.nsfw, false) AS is_nsfw,
       coalesce(f.joined_the_bot + INTERVAL 7 DAY > TIMESTAMPTZ '2025-02-09 12:00:00+00', false) AS is_new,
       r.title, r.username
FROM filtered f LEFT JOIN supergroups_ref r USING (group_id)
WHERE ceil(f.position / 10.0) = least(1, f.n_pages)
