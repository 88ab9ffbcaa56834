-- The 500 busiest known venues with rank and crowd tier.
{live_checkins}
, v AS (
  SELECT p.venue_id, COUNT(*) AS visits, ve.latitude, ve.longitude
  FROM p JOIN venues ve ON ve.venue_id = p.venue_id GROUP BY p.venue_id, ve.latitude, ve.longitude
), k AS (SELECT *, row_number() OVER (ORDER BY visits DESC, venue_id) AS rk FROM v)
SELECT rk AS rank, venue_id, visits, latitude, longitude,
       CAST(CASE WHEN visits < 10 THEN 0 WHEN visits < 100 THEN 1 WHEN visits < 200 THEN 2
                 WHEN visits < 400 THEN 3 WHEN visits < 800 THEN 4 ELSE 5 END AS INTEGER) AS tier
FROM k WHERE rk <= 500
