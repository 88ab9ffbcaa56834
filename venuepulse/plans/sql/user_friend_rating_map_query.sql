-- The map rows of the user with the most located friend ratings (ties to the smaller id).
WITH a AS (
  SELECT f.user_id, r.venue_id, AVG(r.rating) AS rating
  FROM friendships f JOIN ratings r ON r.user_id = f.friend_id
  GROUP BY f.user_id, r.venue_id
), l AS (
  SELECT a.user_id, a.venue_id, a.rating, v.latitude, v.longitude
  FROM a JOIN venues v ON v.venue_id = a.venue_id
), u AS (
  SELECT user_id FROM l GROUP BY user_id ORDER BY COUNT(*) DESC, user_id LIMIT 1
), rows AS (
  SELECT l.* FROM l JOIN u USING (user_id)
), b AS (
  SELECT MIN(rating) AS lo, MAX(rating) AS hi FROM rows
)
SELECT venue_id, rating, latitude, longitude,
       CASE WHEN hi <> lo THEN (rating - lo) / (hi - lo) END AS scaled
FROM rows, b
