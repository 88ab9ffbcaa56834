-- Top 10 venues per hour window by distinct users staying, then seconds overlapping.
WITH o AS (
  SELECT checkin_id, user_id, venue_id, created_at,
         lead(created_at) OVER (PARTITION BY user_id ORDER BY created_at, checkin_id, venue_id) AS nxt
  FROM checkins
), s AS (
  SELECT user_id, venue_id, epoch_us(created_at) AS s_us,
         epoch_us(least(COALESCE(nxt, created_at + INTERVAL 2 HOUR), created_at + INTERVAL 2 HOUR)) AS e_us
  FROM o
), w AS (
  SELECT user_id, venue_id, s_us, e_us,
         unnest(generate_series(CAST(floor(s_us / 3600000000) AS BIGINT), CAST(floor((e_us - 1) / 3600000000) AS BIGINT))) AS wi
  FROM s WHERE e_us > s_us
), a AS (
  SELECT wi, venue_id, COUNT(DISTINCT user_id) AS users,
         CAST(floor(SUM(least(e_us, (wi + 1) * 3600000000) - greatest(s_us, wi * 3600000000)) / 1000000) AS BIGINT) AS seconds
  FROM w GROUP BY 1, 2
), k AS (
  SELECT *, row_number() OVER (PARTITION BY wi ORDER BY users DESC, seconds DESC, venue_id) AS rk FROM a
)
SELECT to_timestamp(wi * 3600) AS window_start, CAST(rk AS INTEGER) AS rank, venue_id, users, CAST(seconds AS BIGINT) AS seconds
FROM k WHERE rk <= 10
