-- Locals, tourists, unknowns and the local share per venue.
WITH j AS (
  SELECT c.venue_id,
         2 * 6371.0 * asin(sqrt(
           power(sin(radians(v.latitude - m.home_latitude) / 2), 2)
           + cos(radians(m.home_latitude)) * cos(radians(v.latitude))
             * power(sin(radians(v.longitude - m.home_longitude) / 2), 2))) AS km
  FROM checkins c JOIN venues v ON v.venue_id = c.venue_id LEFT JOIN members m ON m.user_id = c.user_id
), g AS (
  SELECT venue_id, CASE WHEN km IS NULL THEN 'unknown' WHEN km <= 50 THEN 'local' ELSE 'tourist' END AS grp FROM j
), s AS (
  SELECT venue_id, COUNT(*) FILTER (WHERE grp = 'local') AS locals, COUNT(*) FILTER (WHERE grp = 'tourist') AS tourists,
         COUNT(*) FILTER (WHERE grp = 'unknown') AS unknowns
  FROM g GROUP BY venue_id
)
SELECT *, CASE WHEN locals + tourists > 0 THEN locals / (locals + tourists) END AS local_share FROM s
