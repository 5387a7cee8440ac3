-- Groups per region: all, bot inside, bot inside and active after 2025-02-02 12:00 UTC.
SELECT lang, count(*) AS n_groups,
       count(*) FILTER (WHERE coalesce(bot_inside, false)) AS n_inside,
       count(*) FILTER (WHERE coalesce(bot_inside, false) AND last_date > TIMESTAMPTZ '2025-02-02 12:00:00+00') AS active_7d
FROM supergroups GROUP BY lang
