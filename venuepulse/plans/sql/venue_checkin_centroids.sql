-- Mean device position per venue and its haversine distance from the listed position.
WITH c AS (
  SELECT venue_id,
         COUNT(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS located,
         AVG(latitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS mean_latitude,
         AVG(longitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS mean_longitude
  FROM checkins GROUP BY venue_id
), j AS (
  SELECT c.*, v.latitude AS listed_latitude, v.longitude AS listed_longitude
  FROM c LEFT JOIN venues v ON v.venue_id = c.venue_id
)
SELECT venue_id, located, mean_latitude, mean_longitude, listed_latitude, listed_longitude,
       2 * 6371.0 * asin(sqrt(
         power(sin(radians(mean_latitude - listed_latitude) / 2), 2)
         + cos(radians(listed_latitude)) * cos(radians(mean_latitude))
           * power(sin(radians(mean_longitude - listed_longitude) / 2), 2))) AS offset_km
FROM j
