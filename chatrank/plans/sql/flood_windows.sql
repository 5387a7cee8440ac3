-- Windows of 10 s per chat and sender holding at least 4 messages.
SELECT group_id, user_id, make_timestamp(k * 10000000) AS window_start, make_timestamp((k + 1) * 10000000) AS window_end,
       count(*) AS n_messages
FROM (SELECT *, epoch_us(message_date) // 10000000 AS k FROM messages WHERE message_date IS NOT NULL)
GROUP BY group_id, user_id, k HAVING count(*) >= 4
