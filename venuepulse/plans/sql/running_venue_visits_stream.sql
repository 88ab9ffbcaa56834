-- Running visit totals per known venue with coordinates, final state.
{live_checkins}
SELECT p.venue_id, COUNT(*) AS visits, v.latitude, v.longitude
FROM p JOIN venues v ON v.venue_id = p.venue_id GROUP BY p.venue_id, v.latitude, v.longitude
