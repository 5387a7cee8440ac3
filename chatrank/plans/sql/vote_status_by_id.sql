-- Vote deep links: start arguments that are 'vote' plus a group id.
WITH r AS (
  SELECT seq, user_id, TRY_CAST(replace(lower(command_arg), 'vote', '') AS BIGINT) AS group_id
  FROM (SELECT DISTINCT * FROM updates)
  WHERE chat_type = 'private' AND command = 'start' AND command_arg IS NOT NULL
    AND regexp_full_match(replace(lower(command_arg), 'vote', ''), '[+-]?[0-9]+')
)
SELECT r.seq, r.user_id, r.group_id, s.group_id IS NOT NULL AS found, f.title, f.username, v.vote, v.vote_date
FROM r LEFT JOIN supergroups s USING (group_id) LEFT JOIN supergroups_ref f USING (group_id)
LEFT JOIN votes v ON v.user_id = r.user_id AND v.group_id = r.group_id
WHERE r.group_id IS NOT NULL
