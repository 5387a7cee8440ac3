-- All calendar-week senders with a unique rank by messages, groups, user id (all descending).
WITH t AS (
  SELECT user_id, count(*) AS n_messages, count(DISTINCT group_id) AS n_groups FROM messages
  WHERE user_id IS NOT NULL
    AND message_date > TIMESTAMPTZ '2025-02-03 00:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00'
  GROUP BY user_id
)
SELECT user_id, n_messages, n_groups,
       CAST(row_number() OVER (ORDER BY n_messages DESC, n_groups DESC, user_id DESC) AS INTEGER) AS rank
FROM t
