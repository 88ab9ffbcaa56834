-- Venues with stripped names, a normalised category key and coordinates.
SELECT venue_id,
       NULLIF(trim(venue_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS venue_name,
       NULLIF(lower(trim(category, ' ' || chr(9) || chr(13) || chr(10))), '') AS category_key,
       latitude, longitude
FROM venues
