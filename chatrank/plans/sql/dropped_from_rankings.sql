-- Groups in the rank profile at 2025-02-09 11:57 UTC but not at 12:00 UTC.
SELECT group_id FROM (SELECT coalesce(m.group_id, n.group_id, v.group_id) AS group_id,
       m.rank AS messages_rank, m.lang AS messages_region, m.n_messages AS messages_value,
       n.rank AS members_rank, n.lang AS members_region, n.amount AS members_value, n.updated_date AS members_at,
       v.rank AS votes_rank, v.lang AS votes_region, v.mean_vote AS votes_mean, v.n_votes AS votes_count,
       TIMESTAMPTZ '2025-02-09 11:57:00+00' AS computed_at
FROM (SELECT c.group_id, e.lang, c.n_messages, CAST(rank() OVER (PARTITION BY e.lang ORDER BY c.n_messages DESC) AS INTEGER) AS rank
  FROM (SELECT group_id, count(*) AS n_messages FROM messages
        WHERE message_date > TIMESTAMPTZ '2025-02-03 00:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-09 11:57:00+00' GROUP BY group_id) c
  JOIN (SELECT group_id, lang FROM supergroups WHERE coalesce(bot_inside, false) AND (banned_until IS NULL OR banned_until < TIMESTAMPTZ '2025-02-09 11:57:00+00')) e USING (group_id)) m
FULL JOIN (SELECT n.group_id, e.lang, n.amount, n.updated_date, CAST(rank() OVER (PARTITION BY e.lang ORDER BY n.amount DESC) AS INTEGER) AS rank
  FROM (SELECT group_id, amount, updated_date FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY updated_date DESC, amount DESC) AS rn FROM members
    WHERE group_id IS NOT NULL AND amount IS NOT NULL AND updated_date IS NOT NULL AND updated_date <= TIMESTAMPTZ '2025-02-09 11:57:00+00') WHERE rn = 1) n JOIN (SELECT group_id, lang FROM supergroups WHERE coalesce(bot_inside, false) AND (banned_until IS NULL OR banned_until < TIMESTAMPTZ '2025-02-09 11:57:00+00')) e USING (group_id)) n ON n.group_id = m.group_id
FULL JOIN (SELECT g.group_id, g.lang, g.v AS n_votes, floor((20 * g.s + g.v) / (2 * g.v)) / 10.0 AS mean_vote,
         CAST(g.s * p.n + 10 * p.total AS DOUBLE) / CAST((g.v + 10) * p.n AS DOUBLE) AS score,
         CAST(rank() OVER (PARTITION BY g.lang ORDER BY CAST(g.s * p.n + 10 * p.total AS DOUBLE) / CAST((g.v + 10) * p.n AS DOUBLE) DESC) AS INTEGER) AS rank
  FROM (SELECT sums.*, e.lang FROM (SELECT group_id, count(*) AS v, sum(vote)::BIGINT AS s FROM votes
                                    WHERE vote IS NOT NULL GROUP BY group_id) sums
        JOIN (SELECT group_id, lang FROM supergroups WHERE coalesce(bot_inside, false) AND (banned_until IS NULL OR banned_until < TIMESTAMPTZ '2025-02-09 11:57:00+00')) e USING (group_id)) g
  LEFT JOIN (SELECT e.lang, sum(v) AS n, sum(s) AS total FROM (SELECT group_id, count(*) AS v, sum(vote)::BIGINT AS s FROM votes
                                    WHERE vote IS NOT NULL GROUP BY group_id) sums JOIN (SELECT group_id, lang FROM supergroups WHERE coalesce(bot_inside, false) AND (banned_until IS NULL OR banned_until < TIMESTAMPTZ '2025-02-09 11:57:00+00')) e USING (group_id)
             GROUP BY e.lang HAVING sum(v) >= 10) p ON g.lang = p.lang
  WHERE g.v >= 10) v ON v.group_id = coalesce(m.group_id, n.group_id)) EXCEPT SELECT group_id FROM (SELECT coalesce(m.group_id, n.group_id, v.group_id) AS group_id,
       m.rank AS messages_rank, m.lang AS messages_region, m.n_messages AS messages_value,
       n.rank AS members_rank, n.lang AS members_region, n.amount AS members_value, n.updated_date AS members_at,
       v.rank AS votes_rank, v.lang AS votes_region, v.mean_vote AS votes_mean, v.n_votes AS votes_count,
       TIMESTAMPTZ '2025-02-09 12:00:00+00' AS computed_at
FROM (SELECT c.group_id, e.lang, c.n_messages, CAST(rank() OVER (PARTITION BY e.lang ORDER BY c.n_messages DESC) AS INTEGER) AS rank
  FROM (SELECT group_id, count(*) AS n_messages FROM messages
        WHERE message_date > TIMESTAMPTZ '2025-02-03 00:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00' GROUP BY group_id) c
  JOIN (SELECT group_id, lang FROM supergroups WHERE coalesce(bot_inside, false) AND (banned_until IS NULL OR banned_until < TIMESTAMPTZ '2025-02-09 12:00:00+00')) e USING (group_id)) m
FULL JOIN (SELECT n.group_id, e.lang, n.amount, n.updated_date, CAST(rank() OVER (PARTITION BY e.lang ORDER BY n.amount DESC) AS INTEGER) AS rank
  FROM (SELECT group_id, amount, updated_date FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY updated_date DESC, amount DESC) AS rn FROM members
    WHERE group_id IS NOT NULL AND amount IS NOT NULL AND updated_date IS NOT NULL AND updated_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00') WHERE rn = 1) n JOIN (SELECT group_id, lang FROM supergroups WHERE coalesce(bot_inside, false) AND (banned_until IS NULL OR banned_until < TIMESTAMPTZ '2025-02-09 12:00:00+00')) e USING (group_id)) n ON n.group_id = m.group_id
FULL JOIN (SELECT g.group_id, g.lang, g.v AS n_votes, floor((20 * g.s + g.v) / (2 * g.v)) / 10.0 AS mean_vote,
         CAST(g.s * p.n + 10 * p.total AS DOUBLE) / CAST((g.v + 10) * p.n AS DOUBLE) AS score,
         CAST(rank() OVER (PARTITION BY g.lang ORDER BY CAST(g.s * p.n + 10 * p.total AS DOUBLE) / CAST((g.v + 10) * p.n AS DOUBLE) DESC) AS INTEGER) AS rank
  FROM (SELECT sums.*, e.lang FROM (SELECT group_id, count(*) AS v, sum(vote)::BIGINT AS s FROM votes
                                    WHERE vote IS NOT NULL GROUP BY group_id) sums
        JOIN (SELECT group_id, lang FROM supergroups WHERE coalesce(bot_inside, false) AND (banned_until IS NULL OR banned_until < TIMESTAMPTZ '2025-02-09 12:00:00+00')) e USING (group_id)) g
  LEFT JOIN (SELECT e.lang, sum(v) AS n, sum(s) AS total FROM (SELECT group_id, count(*) AS v, sum(vote)::BIGINT AS s FROM votes
                                    WHERE vote IS NOT NULL GROUP BY group_id) sums JOIN (SELECT group_id, lang FROM supergroups WHERE coalesce(bot_inside, false) AND (banned_until IS NULL OR banned_until < TIMESTAMPTZ '2025-02-09 12:00:00+00')) e USING (group_id)
             GROUP BY e.lang HAVING sum(v) >= 10) p ON g.lang = p.lang
  WHERE g.v >= 10) v ON v.group_id = coalesce(m.group_id, n.group_id))
