-- Page 1 (size 10) of each region's messages board.
WITH counts AS (
  SELECT group_id, count(*) AS n_messages FROM messages
  WHERE message_date > TIMESTAMPTZ '2025-02-03 00:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00'
  GROUP BY group_id
), board AS (
  SELECT c.group_id, s.lang, s.category, s.nsfw, s.joined_the_bot, c.n_messages,
         rank() OVER (PARTITION BY s.lang ORDER BY c.n_messages DESC) AS rank
  FROM counts c JOIN supergroups s USING (group_id)
  WHERE coalesce(s.bot_inside, false) AND (s.banned_until IS NULL OR s.banned_until < TIMESTAMPTZ '2025-02-09 12:00:00+00')
), positioned AS (
  SELECT *, row_number() OVER (PARTITION BY lang ORDER BY rank, group_id) AS position,
         CAST(ceil(count(*) OVER (PARTITION BY lang) / 10.0) AS INTEGER) AS n_pages
  FROM board
)
SELECT lang, group_id, n_messages, rank, CAST(position AS INTEGER) AS position,
       CAST(least(1, n_pages) AS INTEGER) AS page, n_pages
FROM positioned WHERE ceil(position / 10.0) = least(1, n_pages)
