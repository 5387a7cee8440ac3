-- One row per calendar-week sender with the groups written in, busiest first.
WITH c AS (
  SELECT group_id, user_id, count(*) AS n_messages FROM messages
  WHERE message_date > TIMESTAMPTZ '2025-02-03 00:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00'
  GROUP BY group_id, user_id
), r AS (
  SELECT c.*, CAST(rank() OVER (PARTITION BY group_id ORDER BY n_messages DESC) AS INTEGER) AS rank FROM c
)
SELECT r.user_id,
       list({'group_id': r.group_id, 'title': s.title, 'username': s.username, 'n_messages': r.n_messages, 'rank': r.rank}
            ORDER BY r.n_messages DESC, r.group_id ASC) AS groups
FROM r LEFT JOIN supergroups_ref s USING (group_id)
GROUP BY r.user_id
