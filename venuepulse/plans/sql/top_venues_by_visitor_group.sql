-- Top 10 venues for each visitor group by check-in rows.
WITH j AS (
  SELECT c.venue_id,
         2 * 6371.0 * asin(sqrt(
           power(sin(radians(v.latitude - m.home_latitude) / 2), 2)
           + cos(radians(m.home_latitude)) * cos(radians(v.latitude))
             * power(sin(radians(v.longitude - m.home_longitude) / 2), 2))) AS km
  FROM checkins c JOIN venues v ON v.venue_id = c.venue_id LEFT JOIN members m ON m.user_id = c.user_id
), g AS (
  SELECT venue_id, CASE WHEN km IS NULL THEN 'unknown' WHEN km <= 50 THEN 'local' ELSE 'tourist' END AS visitor_group FROM j
), v AS (
  SELECT visitor_group, venue_id, COUNT(*) AS visits FROM g GROUP BY 1, 2
), k AS (
  SELECT *, row_number() OVER (PARTITION BY visitor_group ORDER BY visits DESC, venue_id) AS rk FROM v
)
SELECT visitor_group, CAST(rk AS INTEGER) AS rank, venue_id, visits FROM k WHERE rk <= 10
