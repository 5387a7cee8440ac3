-- Display language from the client tag: 'it', 'en' or 'pt' before the first '-', else 'en'.
SELECT user_id, tg_lang,
       CASE WHEN split_part(tg_lang, '-', 1) IN ('it', 'en', 'pt') THEN split_part(tg_lang, '-', 1) ELSE 'en' END AS lang
FROM users_ref
