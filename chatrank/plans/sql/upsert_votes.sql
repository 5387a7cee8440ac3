-- Next votes after rating presses: the latest non-cancel press per pair replaces the vote.
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, group_id ORDER BY vote_date DESC, seq DESC) AS rn
                 FROM (SELECT DISTINCT * FROM vote_events) WHERE vote IS NOT NULL) WHERE rn = 1
)
SELECT coalesce(v.user_id, p.user_id) AS user_id, coalesce(v.group_id, p.group_id) AS group_id,
       CASE WHEN p.seq IS NOT NULL THEN p.vote ELSE v.vote END AS vote,
       CASE WHEN p.seq IS NOT NULL THEN p.vote_date ELSE v.vote_date END AS vote_date
FROM votes v FULL JOIN p ON v.user_id = p.user_id AND v.group_id = p.group_id
