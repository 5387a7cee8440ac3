-- Messages kept by the rules 4 per 10 s, then 20 per 600 s; rule 2 counts only what rule 1 let through.
WITH a AS (
  SELECT *, epoch_us(message_date) // 10000000 AS w0, epoch_us(message_date) // 600000000 AS w1
  FROM messages WHERE message_date IS NOT NULL
), b AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, user_id, w0 ORDER BY message_date, msg_id) AS p0,
         count(*) OVER (PARTITION BY group_id, user_id, w0) AS t0
  FROM a
), c AS (
  SELECT *, p0 < 4 AS r1 FROM b
), d AS (
  SELECT *, sum(CASE WHEN r1 THEN 1 ELSE 0 END) OVER (PARTITION BY group_id, user_id, w1) AS t1 FROM c
)
SELECT msg_id, group_id, user_id, message_date FROM d WHERE r1 AND t0 < 4 AND t1 < 20
UNION ALL
SELECT msg_id, group_id, user_id, message_date FROM messages WHERE message_date IS NULL
