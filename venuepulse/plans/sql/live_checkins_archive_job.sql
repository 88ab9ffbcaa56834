-- The history, replays once, then the first dated message of each check-in id that it lacks.
{live_checkins}
, h AS (SELECT DISTINCT checkin_id, user_id, venue_id, latitude, longitude, created_at FROM checkins
), a AS (
  SELECT checkin_id, user_id, venue_id, latitude, longitude, created_at,
         row_number() OVER (PARTITION BY checkin_id ORDER BY received_at, topic_partition, message_offset) AS n
  FROM p WHERE created_at IS NOT NULL
)
SELECT * FROM h
UNION ALL
SELECT * EXCLUDE (n) FROM a WHERE n = 1 AND checkin_id NOT IN (SELECT checkin_id FROM h)
