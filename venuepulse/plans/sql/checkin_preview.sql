-- The first 20 check-ins by time, then id.
SELECT CAST(row_number() OVER (ORDER BY created_at, checkin_id) AS INTEGER) AS position,
       checkin_id, user_id, venue_id, latitude, longitude, created_at
FROM checkins
ORDER BY created_at, checkin_id
LIMIT 20
