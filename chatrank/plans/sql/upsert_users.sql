-- Next users after the private updates of the feed.
WITH p AS (
  SELECT * FROM (SELECT DISTINCT * FROM updates) WHERE chat_type = 'private' AND user_id IS NOT NULL
), firsts AS (
  SELECT user_id, ts AS first_ts, language_code AS first_code FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS rn FROM p) WHERE rn = 1
), lasts AS (SELECT user_id, max(ts) AS last_ts FROM p GROUP BY user_id
), codes AS (
  SELECT user_id, language_code FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, seq DESC) AS rn
    FROM p WHERE language_code IS NOT NULL) WHERE rn = 1
), seen AS (
  SELECT f.user_id, f.first_ts, f.first_code, l.last_ts, c.language_code AS last_code
  FROM firsts f JOIN lasts l USING (user_id) LEFT JOIN codes c USING (user_id)
), guess AS (
  SELECT *, CASE WHEN split_part(first_code, '-', 1) IN ('it', 'en', 'pt') THEN split_part(first_code, '-', 1) ELSE 'en' END AS g
  FROM seen
)
SELECT coalesce(u.user_id, n.user_id) AS user_id,
       CASE WHEN u.user_id IS NOT NULL THEN u.lang ELSE n.g END AS lang,
       CASE WHEN u.user_id IS NOT NULL THEN u.region ELSE n.g END AS region,
       CASE WHEN n.user_id IS NOT NULL THEN coalesce(n.last_code, u.tg_lang) ELSE u.tg_lang END AS tg_lang,
       CASE WHEN n.user_id IS NOT NULL THEN false ELSE u.bot_blocked END AS bot_blocked,
       u.banned_on, u.banned_until,
       CASE WHEN u.user_id IS NOT NULL THEN u.weekly_own_digest ELSE true END AS weekly_own_digest,
       u.weekly_groups_digest,
       CASE WHEN n.user_id IS NOT NULL THEN n.last_ts ELSE u.message_date END AS message_date,
       CASE WHEN u.user_id IS NOT NULL THEN u.registered_at ELSE n.first_ts END AS registered_at
FROM users u FULL JOIN guess n ON u.user_id = n.user_id
