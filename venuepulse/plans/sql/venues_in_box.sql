-- Venues inside the city box, bounds inclusive.
SELECT venue_id, latitude, longitude
FROM venues
WHERE latitude BETWEEN 37.70 AND 37.83 AND longitude BETWEEN -122.52 AND -122.35
