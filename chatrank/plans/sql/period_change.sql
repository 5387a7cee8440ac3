-- Trailing (new) versus prior (old) message counts per group. The percent is
-- 100*diff/old rounded to two decimals at the exact binary value of the
-- nearest double, exact ties to even: t = floor(20000*diff/old); an odd t with
-- no remainder is a tie, settled by the sign of double(t)/200 - t/200.
WITH c AS (
  SELECT group_id,
         count(*) FILTER (WHERE message_date >= TIMESTAMPTZ '2025-01-26 12:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-02 12:00:00+00') AS old,
         count(*) FILTER (WHERE message_date > TIMESTAMPTZ '2025-02-02 12:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00') AS new
  FROM messages
  WHERE message_date >= TIMESTAMPTZ '2025-01-26 12:00:00+00' AND message_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00'
  GROUP BY group_id
), n AS (
  SELECT *, 20000 * (new - old) AS num,
         (((20000 * (new - old)) % nullif(old, 0)) + old) % nullif(old, 0) AS rem
  FROM c
), t AS (
  SELECT *, (num - rem) // old AS t FROM n
), s AS (
  SELECT *, CAST(t AS DOUBLE) / 200.0 AS x, ((t % 2) + 2) % 2 AS odd,
         (t - ((t % 2) + 2) % 2) // 2 AS half_down
  FROM t
), v AS (
  SELECT *, x * 134217729.0 AS cx FROM s
), w AS (
  SELECT *, cx - (cx - x) AS hi FROM v
), d AS (
  SELECT *, sign((hi * 200.0 - CAST(t AS DOUBLE)) + (x - hi) * 200.0) AS dir FROM w
)
SELECT group_id, old, new, new - old AS diff,
       CASE WHEN old <> 0 THEN
         CAST(CASE WHEN rem = 0 AND odd = 1 THEN
                CASE WHEN dir > 0 THEN half_down + 1 WHEN dir < 0 THEN half_down
                     WHEN half_down % 2 = 0 THEN half_down ELSE half_down + 1 END
              ELSE (t + 1 - (((t + 1) % 2) + 2) % 2) // 2 END AS DOUBLE) / 100.0
       END AS pct
FROM d
