-- Each press: cancelled, registered (no vote before it) or updated.
WITH e AS (SELECT DISTINCT * FROM vote_events), w AS (
  SELECT e.*, coalesce(sum(CASE WHEN vote IS NOT NULL THEN 1 ELSE 0 END) OVER (
           PARTITION BY user_id, group_id ORDER BY vote_date, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM e
)
SELECT w.seq, w.user_id, w.group_id,
       CASE WHEN w.vote IS NULL THEN 'cancelled'
            WHEN earlier = 0 AND NOT EXISTS (SELECT 1 FROM votes v WHERE v.user_id = w.user_id AND v.group_id = w.group_id) THEN 'registered'
            ELSE 'updated' END AS outcome
FROM w
