-- Top 10 venues per fifteen-minute window by distinct users staying, then seconds.
{live_checkins}
, o AS (
  SELECT checkin_id, user_id, venue_id, created_at,
         lead(created_at) OVER (PARTITION BY user_id ORDER BY created_at, checkin_id, venue_id) AS nxt
  FROM p WHERE created_at IS NOT NULL
), st AS (
  SELECT checkin_id, user_id, venue_id, created_at AS stay_start,
         least(COALESCE(nxt, created_at + INTERVAL 2 HOUR), created_at + INTERVAL 2 HOUR) AS stay_end
  FROM o
), s2 AS (
  SELECT user_id, venue_id, epoch_us(stay_start) AS s_us, epoch_us(stay_end) AS e_us FROM st WHERE stay_end > stay_start
), w AS (
  SELECT user_id, venue_id, s_us, e_us,
         unnest(generate_series(CAST(floor(s_us / 900000000) AS BIGINT), CAST(floor((e_us - 1) / 900000000) AS BIGINT))) AS wi
  FROM s2
), a AS (
  SELECT wi, venue_id, COUNT(DISTINCT user_id) AS users,
         CAST(floor(SUM(least(e_us, (wi + 1) * 900000000) - greatest(s_us, wi * 900000000)) / 1000000) AS BIGINT) AS seconds
  FROM w GROUP BY 1, 2
), k AS (SELECT *, row_number() OVER (PARTITION BY wi ORDER BY users DESC, seconds DESC, venue_id) AS rk FROM a)
SELECT to_timestamp(wi * 900) AS window_start, CAST(rk AS INTEGER) AS rank, venue_id, users, CAST(seconds AS BIGINT) AS seconds
FROM k WHERE rk <= 10
