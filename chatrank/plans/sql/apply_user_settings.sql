-- Next users after private menu choices: the latest change per user and field wins.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity_id, field ORDER BY ts DESC, seq DESC) AS rn
                 FROM setting_changes
                 WHERE entity_id > 0 AND field IN ('lang', 'region', 'weekly_own_digest')) WHERE rn = 1
), p AS (
  SELECT entity_id AS user_id,
         bool_or(field = 'lang') AS has_lang, max(value) FILTER (WHERE field = 'lang') AS v_lang,
         bool_or(field = 'region') AS has_region, max(value) FILTER (WHERE field = 'region') AS v_region,
         max(CASE value WHEN 'true' THEN true WHEN 'false' THEN false END) FILTER (WHERE field = 'weekly_own_digest') AS v_digest
  FROM latest GROUP BY entity_id
)
SELECT u.user_id, CASE WHEN p.has_lang THEN p.v_lang ELSE u.lang END AS lang,
       CASE WHEN p.has_region THEN p.v_region ELSE u.region END AS region,
       u.tg_lang, u.bot_blocked, u.banned_on, u.banned_until,
       coalesce(p.v_digest, u.weekly_own_digest) AS weekly_own_digest,
       u.weekly_groups_digest, u.message_date, u.registered_at
FROM users u LEFT JOIN p USING (user_id)
