-- Replayed check-ins per known venue with its coordinates.
SELECT c.venue_id, COUNT(*) AS visits, any_value(v.latitude) AS latitude, any_value(v.longitude) AS longitude
FROM checkins c JOIN venues v ON v.venue_id = c.venue_id GROUP BY c.venue_id
