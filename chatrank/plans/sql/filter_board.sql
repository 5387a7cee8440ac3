-- Messages board narrowed to region 'en', no category.
WITH counts AS (
  SELECT group_id, count(*) AS n_messages FROM messages
  WHERE message_date > TIMESTAMPTZ '2025-02-03 00:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00'
  GROUP BY group_id
), board AS (
  SELECT c.group_id, s.lang, s.category, s.nsfw, s.joined_the_bot, c.n_messages,
         rank() OVER (PARTITION BY s.lang ORDER BY c.n_messages DESC) AS rank
  FROM counts c JOIN supergroups s USING (group_id)
  WHERE coalesce(s.bot_inside, false) AND (s.banned_until IS NULL OR s.banned_until < TIMESTAMPTZ '2025-02-09 12:00:00+00')
)
SELECT group_id, lang, category, n_messages, rank FROM board WHERE lang = 'en'
