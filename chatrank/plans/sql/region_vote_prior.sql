-- Vote-weighted mean per region over eligible groups.
WITH eligible AS (
  SELECT group_id, lang FROM supergroups
  WHERE coalesce(bot_inside, false) AND (banned_until IS NULL OR banned_until < TIMESTAMPTZ '2025-02-09 12:00:00+00')
)
SELECT e.lang, count(*) AS n_votes, sum(v.vote)::BIGINT AS vote_sum, sum(v.vote)::DOUBLE / count(*) AS prior
FROM votes v JOIN eligible e USING (group_id)
WHERE v.vote IS NOT NULL
GROUP BY e.lang HAVING count(*) >= 10
