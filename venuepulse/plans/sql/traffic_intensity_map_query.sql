-- The 500 busiest known venues with visits scaled to 0..1 among them.
{live_checkins}
, v AS (
  SELECT p.venue_id, COUNT(*) AS visits, ve.latitude, ve.longitude
  FROM p JOIN venues ve ON ve.venue_id = p.venue_id GROUP BY p.venue_id, ve.latitude, ve.longitude
), k AS (SELECT *, row_number() OVER (ORDER BY visits DESC, venue_id) AS rk FROM v), top AS (SELECT * FROM k WHERE rk <= 500),
b AS (SELECT MIN(visits) AS lo, MAX(visits) AS hi FROM top)
SELECT venue_id, visits, latitude, longitude,
       CASE WHEN hi <> lo THEN CAST(visits - lo AS DOUBLE) / (hi - lo) END AS intensity
FROM top, b
