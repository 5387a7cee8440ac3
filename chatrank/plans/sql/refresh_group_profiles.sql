-- Next supergroups_ref after ok member polls: title always, handle only when returned.
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY ts DESC, seq DESC) AS rn
                 FROM chat_outcomes WHERE source = 'poll' AND status = 'ok') WHERE rn = 1
)
SELECT coalesce(r.group_id, p.entity_id) AS group_id,
       CASE WHEN p.entity_id IS NOT NULL THEN p.title ELSE r.title END AS title,
       CASE WHEN p.entity_id IS NOT NULL THEN coalesce(p.username, r.username) ELSE r.username END AS username,
       r.message_date
FROM supergroups_ref r FULL JOIN p ON r.group_id = p.entity_id
