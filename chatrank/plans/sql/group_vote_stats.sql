-- Vote count, sum and half-up mean per group with at least 10 votes.
SELECT group_id, count(*) AS n_votes, sum(vote)::BIGINT AS vote_sum,
       floor((20 * sum(vote) + count(*)) / (2 * count(*))) / 10.0 AS mean_vote
FROM votes WHERE vote IS NOT NULL
GROUP BY group_id HAVING count(*) >= 10
