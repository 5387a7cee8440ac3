-- Settings and status for ids asked about with 'infoid'.
WITH r AS (
  SELECT seq, TRY_CAST(trim(command_arg) AS BIGINT) AS id
  FROM (SELECT DISTINCT * FROM updates)
  WHERE command = 'infoid' AND regexp_full_match(trim(command_arg), '[+-]?[0-9]+')
)
SELECT r.seq, r.id, 'user' AS kind, u.user_id IS NOT NULL AS known,
       CASE WHEN u.user_id IS NULL THEN 'en' ELSE u.lang END AS lang, u.region, u.bot_blocked,
       CAST(NULL AS VARCHAR) AS category, CAST(NULL AS BOOLEAN) AS bot_inside, CAST(NULL AS TIMESTAMPTZ) AS banned_until
FROM r LEFT JOIN users u ON u.user_id = r.id WHERE r.id > 0
UNION ALL
SELECT r.seq, r.id, 'group', s.group_id IS NOT NULL, s.lang, NULL, NULL, s.category, s.bot_inside, s.banned_until
FROM r LEFT JOIN supergroups s ON s.group_id = r.id WHERE r.id <= 0
