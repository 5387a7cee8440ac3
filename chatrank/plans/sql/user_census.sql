-- Private users per region: all, reachable, reachable and active after 2025-02-02 12:00 UTC.
SELECT region, count(*) AS n_users,
       count(*) FILTER (WHERE bot_blocked = false) AS n_reachable,
       count(*) FILTER (WHERE bot_blocked = false AND message_date > TIMESTAMPTZ '2025-02-02 12:00:00+00') AS n_active_7d
FROM users GROUP BY region
