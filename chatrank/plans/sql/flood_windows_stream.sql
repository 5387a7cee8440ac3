-- Windows of 10 s per chat and sender holding at least 4 of the feed's group messages (each update once).
WITH u AS (SELECT DISTINCT * FROM updates), m AS (
  SELECT *, epoch_us(ts) // 10000000 AS k FROM u
  WHERE chat_type = 'supergroup' AND chat_username IS NOT NULL AND chat_username <> '' AND command IS NULL
)
SELECT chat_id AS group_id, user_id, make_timestamp(k * 10000000) AS window_start, make_timestamp((k + 1) * 10000000) AS window_end,
       count(*) AS n_messages
FROM m GROUP BY chat_id, user_id, k HAVING count(*) >= 4
