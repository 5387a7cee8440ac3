-- Weekly digest rows of subscribed groups at 2025-02-09 12:00 UTC: trailing (new) and prior (old) values,
-- regional ranks among eligible groups with a nonzero value, vote boards at both cutoffs, changes and percents.
WITH recipients AS (
  SELECT group_id, lang, last_date FROM supergroups WHERE coalesce(weekly_digest, false) AND coalesce(bot_inside, false)
), act AS (
  SELECT group_id,
         count(*) FILTER (WHERE message_date > TIMESTAMPTZ '2025-02-02 12:00:00+00') AS msgs_new,
         count(*) FILTER (WHERE message_date <= TIMESTAMPTZ '2025-02-02 12:00:00+00') AS msgs_old,
         count(DISTINCT user_id) FILTER (WHERE message_date > TIMESTAMPTZ '2025-02-02 12:00:00+00') AS users_new,
         count(DISTINCT user_id) FILTER (WHERE message_date <= TIMESTAMPTZ '2025-02-02 12:00:00+00') AS users_old
  FROM messages WHERE message_date >= TIMESTAMPTZ '2025-01-26 12:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00'
  GROUP BY group_id
), mem AS (
  SELECT coalesce(n.group_id, o.group_id) AS group_id, n.amount AS members_new, o.amount AS members_old
  FROM (SELECT group_id, amount, updated_date FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY updated_date DESC, amount DESC) AS rn FROM members
    WHERE group_id IS NOT NULL AND amount IS NOT NULL AND updated_date IS NOT NULL AND updated_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00') WHERE rn = 1) n FULL JOIN (SELECT group_id, amount, updated_date FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY updated_date DESC, amount DESC) AS rn FROM members
    WHERE group_id IS NOT NULL AND amount IS NOT NULL AND updated_date IS NOT NULL AND updated_date <= TIMESTAMPTZ '2025-02-02 12:00:00+00') WHERE rn = 1) o ON n.group_id = o.group_id
), vals AS (
  SELECT coalesce(a.group_id, m.group_id) AS group_id, a.msgs_new, a.msgs_old, a.users_new, a.users_old, m.members_new, m.members_old
  FROM act a FULL JOIN mem m ON a.group_id = m.group_id
), rk AS (
  SELECT x.group_id,
         CASE WHEN coalesce(x.msgs_new, 0) <> 0 THEN CAST(rank() OVER (PARTITION BY e.lang ORDER BY (coalesce(x.msgs_new, 0) <> 0) DESC, coalesce(x.msgs_new, 0) DESC) AS INTEGER) ELSE 0 END AS msgs_rank_new,
         CASE WHEN coalesce(x.msgs_old, 0) <> 0 THEN CAST(rank() OVER (PARTITION BY e.lang ORDER BY (coalesce(x.msgs_old, 0) <> 0) DESC, coalesce(x.msgs_old, 0) DESC) AS INTEGER) ELSE 0 END AS msgs_rank_old,
         CASE WHEN coalesce(x.users_new, 0) <> 0 THEN CAST(rank() OVER (PARTITION BY e.lang ORDER BY (coalesce(x.users_new, 0) <> 0) DESC, coalesce(x.users_new, 0) DESC) AS INTEGER) ELSE 0 END AS users_rank_new,
         CASE WHEN coalesce(x.users_old, 0) <> 0 THEN CAST(rank() OVER (PARTITION BY e.lang ORDER BY (coalesce(x.users_old, 0) <> 0) DESC, coalesce(x.users_old, 0) DESC) AS INTEGER) ELSE 0 END AS users_rank_old,
         CASE WHEN coalesce(x.members_new, 0) <> 0 THEN CAST(rank() OVER (PARTITION BY e.lang ORDER BY (coalesce(x.members_new, 0) <> 0) DESC, coalesce(x.members_new, 0) DESC) AS INTEGER) ELSE 0 END AS members_rank_new,
         CASE WHEN coalesce(x.members_old, 0) <> 0 THEN CAST(rank() OVER (PARTITION BY e.lang ORDER BY (coalesce(x.members_old, 0) <> 0) DESC, coalesce(x.members_old, 0) DESC) AS INTEGER) ELSE 0 END AS members_rank_old
  FROM vals x JOIN (SELECT group_id, lang FROM supergroups WHERE coalesce(bot_inside, false) AND (banned_until IS NULL OR banned_until < TIMESTAMPTZ '2025-02-09 12:00:00+00')) e USING (group_id)
), vn AS (SELECT g.group_id, g.lang, g.v AS n_votes, floor((20 * g.s + g.v) / (2 * g.v)) / 10.0 AS mean_vote,
         CAST(g.s * p.n + 10 * p.total AS DOUBLE) / CAST((g.v + 10) * p.n AS DOUBLE) AS score,
         CAST(rank() OVER (PARTITION BY g.lang ORDER BY CAST(g.s * p.n + 10 * p.total AS DOUBLE) / CAST((g.v + 10) * p.n AS DOUBLE) DESC) AS INTEGER) AS rank
  FROM (SELECT sums.*, e.lang FROM (SELECT group_id, count(*) AS v, sum(vote)::BIGINT AS s FROM votes
                                    WHERE vote IS NOT NULL AND vote_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00' GROUP BY group_id) sums
        JOIN (SELECT group_id, lang FROM supergroups WHERE coalesce(bot_inside, false) AND (banned_until IS NULL OR banned_until < TIMESTAMPTZ '2025-02-09 12:00:00+00')) e USING (group_id)) g
  LEFT JOIN (SELECT e.lang, sum(v) AS n, sum(s) AS total FROM (SELECT group_id, count(*) AS v, sum(vote)::BIGINT AS s FROM votes
                                    WHERE vote IS NOT NULL AND vote_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00' GROUP BY group_id) sums JOIN (SELECT group_id, lang FROM supergroups WHERE coalesce(bot_inside, false) AND (banned_until IS NULL OR banned_until < TIMESTAMPTZ '2025-02-09 12:00:00+00')) e USING (group_id)
             GROUP BY e.lang HAVING sum(v) >= 10) p ON g.lang = p.lang
  WHERE g.v >= 10), vo AS (SELECT g.group_id, g.lang, g.v AS n_votes, floor((20 * g.s + g.v) / (2 * g.v)) / 10.0 AS mean_vote,
         CAST(g.s * p.n + 10 * p.total AS DOUBLE) / CAST((g.v + 10) * p.n AS DOUBLE) AS score,
         CAST(rank() OVER (PARTITION BY g.lang ORDER BY CAST(g.s * p.n + 10 * p.total AS DOUBLE) / CAST((g.v + 10) * p.n AS DOUBLE) DESC) AS INTEGER) AS rank
  FROM (SELECT sums.*, e.lang FROM (SELECT group_id, count(*) AS v, sum(vote)::BIGINT AS s FROM votes
                                    WHERE vote IS NOT NULL AND vote_date <= TIMESTAMPTZ '2025-02-02 12:00:00+00' GROUP BY group_id) sums
        JOIN (SELECT group_id, lang FROM supergroups WHERE coalesce(bot_inside, false) AND (banned_until IS NULL OR banned_until < TIMESTAMPTZ '2025-02-09 12:00:00+00')) e USING (group_id)) g
  LEFT JOIN (SELECT e.lang, sum(v) AS n, sum(s) AS total FROM (SELECT group_id, count(*) AS v, sum(vote)::BIGINT AS s FROM votes
                                    WHERE vote IS NOT NULL AND vote_date <= TIMESTAMPTZ '2025-02-02 12:00:00+00' GROUP BY group_id) sums JOIN (SELECT group_id, lang FROM supergroups WHERE coalesce(bot_inside, false) AND (banned_until IS NULL OR banned_until < TIMESTAMPTZ '2025-02-09 12:00:00+00')) e USING (group_id)
             GROUP BY e.lang HAVING sum(v) >= 10) p ON g.lang = p.lang
  WHERE g.v >= 10
), base AS (
  SELECT r.group_id, r.lang, r.last_date,
         coalesce(x.msgs_new, 0) AS msgs_new, coalesce(x.msgs_old, 0) AS msgs_old,
         coalesce(k.msgs_rank_new, 0) AS msgs_rank_new, coalesce(k.msgs_rank_old, 0) AS msgs_rank_old,
         CAST(coalesce(x.members_new, 0) AS INTEGER) AS members_new, CAST(coalesce(x.members_old, 0) AS INTEGER) AS members_old,
         coalesce(k.members_rank_new, 0) AS members_rank_new, coalesce(k.members_rank_old, 0) AS members_rank_old,
         CAST(coalesce(vn.mean_vote, 0) AS DOUBLE) AS votes_mean_new, CAST(coalesce(vo.mean_vote, 0) AS DOUBLE) AS votes_mean_old,
         coalesce(vn.n_votes, 0) AS votes_count_new, coalesce(vo.n_votes, 0) AS votes_count_old,
         coalesce(vn.rank, 0) AS votes_rank_new, coalesce(vo.rank, 0) AS votes_rank_old,
         coalesce(x.users_new, 0) AS users_new, coalesce(x.users_old, 0) AS users_old,
         coalesce(k.users_rank_new, 0) AS users_rank_new, coalesce(k.users_rank_old, 0) AS users_rank_old
  FROM recipients r LEFT JOIN vals x USING (group_id) LEFT JOIN rk k USING (group_id)
  LEFT JOIN vn USING (group_id) LEFT JOIN vo USING (group_id)
), p_msgs1 AS (
  SELECT *, 20000 * (msgs_new - msgs_old) AS p_msgs_num, (((20000 * (msgs_new - msgs_old)) % nullif(msgs_old, 0)) + msgs_old) % nullif(msgs_old, 0) AS p_msgs_rem FROM base
), p_msgs2 AS (SELECT *, (p_msgs_num - p_msgs_rem) // nullif(msgs_old, 0) AS p_msgs_t FROM p_msgs1
), p_msgs3 AS (SELECT *, CAST(p_msgs_t AS DOUBLE) / 200.0 AS p_msgs_x, ((p_msgs_t % 2) + 2) % 2 AS p_msgs_odd, (p_msgs_t - ((p_msgs_t % 2) + 2) % 2) // 2 AS p_msgs_half FROM p_msgs2
), p_msgs4 AS (SELECT *, p_msgs_x * 134217729.0 AS p_msgs_cx FROM p_msgs3
), p_msgs5 AS (SELECT *, p_msgs_cx - (p_msgs_cx - p_msgs_x) AS p_msgs_hi FROM p_msgs4
), p_msgs6 AS (SELECT *, sign((p_msgs_hi * 200.0 - CAST(p_msgs_t AS DOUBLE)) + (p_msgs_x - p_msgs_hi) * 200.0) AS p_msgs_dir FROM p_msgs5
), p_msgs7 AS (
  SELECT *, CASE WHEN msgs_old <> 0 THEN CAST(CASE WHEN p_msgs_rem = 0 AND p_msgs_odd = 1 THEN
         CASE WHEN p_msgs_dir > 0 THEN p_msgs_half + 1 WHEN p_msgs_dir < 0 THEN p_msgs_half WHEN p_msgs_half % 2 = 0 THEN p_msgs_half ELSE p_msgs_half + 1 END
       ELSE (p_msgs_t + 1 - (((p_msgs_t + 1) % 2) + 2) % 2) // 2 END AS DOUBLE) / 100.0 END AS msgs_pct FROM p_msgs6
), p_members1 AS (
  SELECT *, 20000 * (members_new - members_old) AS p_members_num, (((20000 * (members_new - members_old)) % nullif(members_old, 0)) + members_old) % nullif(members_old, 0) AS p_members_rem FROM p_msgs7
), p_members2 AS (SELECT *, (p_members_num - p_members_rem) // nullif(members_old, 0) AS p_members_t FROM p_members1
), p_members3 AS (SELECT *, CAST(p_members_t AS DOUBLE) / 200.0 AS p_members_x, ((p_members_t % 2) + 2) % 2 AS p_members_odd, (p_members_t - ((p_members_t % 2) + 2) % 2) // 2 AS p_members_half FROM p_members2
), p_members4 AS (SELECT *, p_members_x * 134217729.0 AS p_members_cx FROM p_members3
), p_members5 AS (SELECT *, p_members_cx - (p_members_cx - p_members_x) AS p_members_hi FROM p_members4
), p_members6 AS (SELECT *, sign((p_members_hi * 200.0 - CAST(p_members_t AS DOUBLE)) + (p_members_x - p_members_hi) * 200.0) AS p_members_dir FROM p_members5
), p_members7 AS (
  SELECT *, CASE WHEN members_old <> 0 THEN CAST(CASE WHEN p_members_rem = 0 AND p_members_odd = 1 THEN
         CASE WHEN p_members_dir > 0 THEN p_members_half + 1 WHEN p_members_dir < 0 THEN p_members_half WHEN p_members_half % 2 = 0 THEN p_members_half ELSE p_members_half + 1 END
       ELSE (p_members_t + 1 - (((p_members_t + 1) % 2) + 2) % 2) // 2 END AS DOUBLE) / 100.0 END AS members_pct FROM p_members6
), p_users1 AS (
  SELECT *, 20000 * (users_new - users_old) AS p_users_num, (((20000 * (users_new - users_old)) % nullif(users_old, 0)) + users_old) % nullif(users_old, 0) AS p_users_rem FROM p_members7
), p_users2 AS (SELECT *, (p_users_num - p_users_rem) // nullif(users_old, 0) AS p_users_t FROM p_users1
), p_users3 AS (SELECT *, CAST(p_users_t AS DOUBLE) / 200.0 AS p_users_x, ((p_users_t % 2) + 2) % 2 AS p_users_odd, (p_users_t - ((p_users_t % 2) + 2) % 2) // 2 AS p_users_half FROM p_users2
), p_users4 AS (SELECT *, p_users_x * 134217729.0 AS p_users_cx FROM p_users3
), p_users5 AS (SELECT *, p_users_cx - (p_users_cx - p_users_x) AS p_users_hi FROM p_users4
), p_users6 AS (SELECT *, sign((p_users_hi * 200.0 - CAST(p_users_t AS DOUBLE)) + (p_users_x - p_users_hi) * 200.0) AS p_users_dir FROM p_users5
), p_users7 AS (
  SELECT *, CASE WHEN users_old <> 0 THEN CAST(CASE WHEN p_users_rem = 0 AND p_users_odd = 1 THEN
         CASE WHEN p_users_dir > 0 THEN p_users_half + 1 WHEN p_users_dir < 0 THEN p_users_half WHEN p_users_half % 2 = 0 THEN p_users_half ELSE p_users_half + 1 END
       ELSE (p_users_t + 1 - (((p_users_t + 1) % 2) + 2) % 2) // 2 END AS DOUBLE) / 100.0 END AS users_pct FROM p_users6
)
SELECT group_id, lang, last_date,
       msgs_new, msgs_old, msgs_rank_new, msgs_rank_old, msgs_new - msgs_old AS msgs_diff, msgs_pct,
       members_new, members_old, members_rank_new, members_rank_old, CAST(members_new - members_old AS INTEGER) AS members_diff, members_pct,
       votes_mean_new, votes_mean_old, votes_count_new, votes_count_old, votes_rank_new, votes_rank_old,
       users_new, users_old, users_rank_new, users_rank_old, users_new - users_old AS users_diff, users_pct
FROM p_users7
