-- Stays: each check-in until the user's next one or two hours, whichever is first.
WITH o AS (
  SELECT checkin_id, user_id, venue_id, created_at,
         lead(created_at) OVER (PARTITION BY user_id ORDER BY created_at, checkin_id, venue_id) AS nxt
  FROM checkins
), s AS (
  SELECT checkin_id, user_id, venue_id, created_at AS stay_start,
         least(COALESCE(nxt, created_at + INTERVAL 2 HOUR), created_at + INTERVAL 2 HOUR) AS stay_end
  FROM o
)
SELECT * FROM s WHERE stay_end > stay_start
