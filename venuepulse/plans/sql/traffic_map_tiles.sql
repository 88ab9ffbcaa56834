-- Live visits of all venues summed into square map cells, at zoom levels 0 to 12.
{live_checkins}, v AS (
  SELECT p.venue_id, COUNT(*) AS visits, any_value(v.latitude) AS latitude, any_value(v.longitude) AS longitude
  FROM p JOIN venues v ON v.venue_id = p.venue_id GROUP BY p.venue_id
), c AS (
  SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor(longitude * 2 ** zoom) AS BIGINT) AS x,
         CAST(floor(latitude * 2 ** zoom) AS BIGINT) AS y, venue_id, visits
  FROM v, range(13) z(zoom) WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT zoom, x, y, COUNT(*) AS venues, CAST(SUM(visits) AS BIGINT) AS visits,
       first(venue_id ORDER BY visits DESC, venue_id) AS busiest_venue_id
FROM c GROUP BY zoom, x, y
