-- Top 10 venues per ten-minute window and visitor group.
{live_checkins}
, j AS (
  SELECT to_timestamp(floor(epoch_us(p.created_at) / 600000000) * 600) AS window_start, p.venue_id,
         2 * 6371.0 * asin(sqrt(
           power(sin(radians(v.latitude - m.home_latitude) / 2), 2)
           + cos(radians(m.home_latitude)) * cos(radians(v.latitude))
             * power(sin(radians(v.longitude - m.home_longitude) / 2), 2))) AS km
  FROM p JOIN venues v ON v.venue_id = p.venue_id LEFT JOIN members m ON m.user_id = p.user_id
  WHERE p.created_at IS NOT NULL
), g AS (
  SELECT window_start, venue_id, CASE WHEN km IS NULL THEN 'unknown' WHEN km <= 50 THEN 'local' ELSE 'tourist' END AS visitor_group FROM j
), a AS (SELECT window_start, visitor_group, venue_id, COUNT(*) AS visits FROM g GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY window_start, visitor_group ORDER BY visits DESC, venue_id) AS rk FROM a)
SELECT window_start, visitor_group, CAST(rk AS INTEGER) AS rank, venue_id, visits FROM k WHERE rk <= 10
