-- Check-ins at venues inside the city box.
SELECT c.*
FROM checkins c
WHERE c.venue_id IN (
  SELECT venue_id FROM venues
  WHERE latitude BETWEEN 37.70 AND 37.83 AND longitude BETWEEN -122.52 AND -122.35)
