-- Stays of the stream check-ins: until the next check-in or two hours.
{live_checkins}
, o AS (
  SELECT checkin_id, user_id, venue_id, created_at,
         lead(created_at) OVER (PARTITION BY user_id ORDER BY created_at, checkin_id, venue_id) AS nxt
  FROM p WHERE created_at IS NOT NULL
), st AS (
  SELECT checkin_id, user_id, venue_id, created_at AS stay_start,
         least(COALESCE(nxt, created_at + INTERVAL 2 HOUR), created_at + INTERVAL 2 HOUR) AS stay_end
  FROM o
)
SELECT * FROM st WHERE stay_end > stay_start
