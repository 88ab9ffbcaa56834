-- Verdict per friend average with threshold 3.5.
WITH a AS (
  SELECT f.user_id, r.venue_id, AVG(r.rating) AS rating
  FROM friendships f JOIN ratings r ON r.user_id = f.friend_id
  GROUP BY f.user_id, r.venue_id
)
SELECT user_id, venue_id, rating,
       CASE WHEN rating IS NULL THEN 'unknown' WHEN rating >= 3.5 THEN 'recommend' ELSE 'not_recommend' END AS verdict
FROM a
