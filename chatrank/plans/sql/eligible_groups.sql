-- Groups allowed on boards at 2025-02-09 12:00 UTC.
SELECT group_id, lang, category, nsfw, joined_the_bot
FROM supergroups
WHERE coalesce(bot_inside, false)
  AND (banned_until IS NULL OR banned_until < TIMESTAMPTZ '2025-02-09 12:00:00+00')
