-- Next supergroups after menu choices: the latest change per group and field wins.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity_id, field ORDER BY ts DESC, seq DESC) AS rn
                 FROM setting_changes
                 WHERE entity_id < 0 AND field IN ('category', 'lang', 'nsfw', 'weekly_digest')) WHERE rn = 1
), p AS (
  SELECT entity_id AS group_id,
         bool_or(field = 'lang') AS has_lang, max(value) FILTER (WHERE field = 'lang') AS v_lang,
         max(CASE value WHEN 'true' THEN true WHEN 'false' THEN false END) FILTER (WHERE field = 'nsfw') AS v_nsfw,
         max(CASE value WHEN 'true' THEN true WHEN 'false' THEN false END) FILTER (WHERE field = 'weekly_digest') AS v_digest,
         bool_or(field = 'category') AS has_category, max(value) FILTER (WHERE field = 'category') AS v_category
  FROM latest GROUP BY entity_id
)
SELECT s.group_id, CASE WHEN p.has_lang THEN p.v_lang ELSE s.lang END AS lang,
       coalesce(p.v_nsfw, s.nsfw) AS nsfw, coalesce(p.v_digest, s.weekly_digest) AS weekly_digest,
       s.joined_the_bot, s.banned_on, s.banned_until, s.ban_reason, s.bot_inside, s.last_date,
       CASE WHEN p.has_category THEN p.v_category ELSE s.category END AS category
FROM supergroups s LEFT JOIN p USING (group_id)
