-- Route of each distinct update.
SELECT seq, chat_id,
       CASE WHEN chat_type = 'private' THEN 'private'
            WHEN chat_type = 'supergroup' AND (chat_username IS NULL OR chat_username = '') THEN 'unsupported'
            WHEN chat_type = 'supergroup' AND command IS NOT NULL THEN 'group_command'
            WHEN chat_type = 'supergroup' THEN 'group_message'
            ELSE 'ignored' END AS route
FROM (SELECT DISTINCT * FROM updates)
