-- Check-ins at known venues labelled local, tourist or unknown (radius 50 km).
WITH j AS (
  SELECT c.checkin_id, c.user_id, c.venue_id, c.created_at,
         2 * 6371.0 * asin(sqrt(
           power(sin(radians(v.latitude - m.home_latitude) / 2), 2)
           + cos(radians(m.home_latitude)) * cos(radians(v.latitude))
             * power(sin(radians(v.longitude - m.home_longitude) / 2), 2))) AS km
  FROM checkins c JOIN venues v ON v.venue_id = c.venue_id LEFT JOIN members m ON m.user_id = c.user_id
)
SELECT checkin_id, user_id, venue_id, created_at,
       CASE WHEN km IS NULL THEN 'unknown' WHEN km <= 50 THEN 'local' ELSE 'tourist' END AS visitor_group
FROM j
