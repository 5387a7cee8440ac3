-- The feed's group messages (first copy per message) kept by the rules 4 per 10 s, then 20 per 600 s.
WITH u AS (SELECT DISTINCT * FROM updates), c AS (
  SELECT * FROM u
  WHERE chat_type = 'supergroup' AND chat_username IS NOT NULL AND chat_username <> '' AND command IS NULL
    
), first AS (
  SELECT msg_id, chat_id AS group_id, user_id, ts AS message_date FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id, chat_id ORDER BY ts, seq) AS rn FROM c) WHERE rn = 1
), a AS (
  SELECT *, epoch_us(message_date) // 10000000 AS w0, epoch_us(message_date) // 600000000 AS w1 FROM first
), b AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, user_id, w0 ORDER BY message_date, msg_id) AS p0,
         count(*) OVER (PARTITION BY group_id, user_id, w0) AS t0
  FROM a
), d AS (
  SELECT *, sum(CASE WHEN p0 < 4 THEN 1 ELSE 0 END) OVER (PARTITION BY group_id, user_id, w1) AS t1 FROM b
), kept AS (
  SELECT msg_id, group_id, user_id, message_date FROM d WHERE p0 < 4 AND t0 < 4 AND t1 < 20
)
SELECT * FROM kept
