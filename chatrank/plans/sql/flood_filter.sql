-- Messages kept by the rule 4 per 10 s: a window holding 4 or more keeps none.
WITH w AS (
  SELECT *, count(*) OVER (PARTITION BY group_id, user_id, epoch_us(message_date) // 10000000) AS n
  FROM messages WHERE message_date IS NOT NULL
)
SELECT msg_id, group_id, user_id, message_date FROM w WHERE n < 4
UNION ALL
SELECT msg_id, group_id, user_id, message_date FROM messages WHERE message_date IS NULL
