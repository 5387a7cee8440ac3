-- Member snapshots from ok polls that returned an amount.
SELECT entity_id AS group_id, amount, ts AS updated_date FROM chat_outcomes
WHERE source = 'poll' AND status = 'ok' AND amount IS NOT NULL
