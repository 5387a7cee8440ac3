-- Bayesian score (s*N + m*S) / ((v+m)*N) with m = 10.
WITH eligible AS (
  SELECT group_id, lang FROM supergroups
  WHERE coalesce(bot_inside, false) AND (banned_until IS NULL OR banned_until < TIMESTAMPTZ '2025-02-09 12:00:00+00')
), sums AS (
  SELECT group_id, count(*) AS v, sum(vote)::BIGINT AS s FROM votes WHERE vote IS NOT NULL GROUP BY group_id
), g AS (
  SELECT sums.*, e.lang FROM sums JOIN eligible e USING (group_id)
), prior AS (
  SELECT lang, sum(v) AS n, sum(s) AS total FROM g GROUP BY lang HAVING sum(v) >= 10
)
SELECT g.group_id, g.lang, g.v AS n_votes,
       floor((20 * g.s + g.v) / (2 * g.v)) / 10.0 AS mean_vote,
       CAST(g.s * p.n + 10 * p.total AS DOUBLE) / CAST((g.v + 10) * p.n AS DOUBLE) AS score
FROM g LEFT JOIN prior p ON g.lang = p.lang
WHERE g.v >= 10
