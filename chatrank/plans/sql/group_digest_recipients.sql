-- Groups receiving the weekly digest.
SELECT group_id, lang, nsfw, joined_the_bot, last_date FROM supergroups
WHERE coalesce(weekly_digest, false) AND coalesce(bot_inside, false)
