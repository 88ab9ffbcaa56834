-- Friend averages at known venues with the venue's coordinates.
WITH a AS (
  SELECT f.user_id, r.venue_id, AVG(r.rating) AS rating
  FROM friendships f JOIN ratings r ON r.user_id = f.friend_id
  GROUP BY f.user_id, r.venue_id
)
SELECT a.user_id, a.venue_id, a.rating, v.latitude, v.longitude
FROM a JOIN venues v ON v.venue_id = a.venue_id
