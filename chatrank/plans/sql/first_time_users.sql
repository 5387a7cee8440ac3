-- Private 'start' senders not yet known, with their earliest such update.
WITH s AS (
  SELECT * FROM (SELECT DISTINCT * FROM updates)
  WHERE chat_type = 'private' AND command = 'start' AND user_id IS NOT NULL
    AND user_id NOT IN (SELECT user_id FROM users)
), w AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS rn FROM s)
SELECT user_id, seq AS first_seq, ts AS first_ts, language_code FROM w WHERE rn = 1
