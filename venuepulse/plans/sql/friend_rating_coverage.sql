-- Per user: venues with a friend average, those the user rated, and those recommendable at 3.5.
WITH a AS (
  SELECT f.user_id, r.venue_id, AVG(r.rating) AS rating
  FROM friendships f JOIN ratings r ON r.user_id = f.friend_id
  GROUP BY f.user_id, r.venue_id
), own AS (SELECT DISTINCT user_id, venue_id FROM ratings)
SELECT a.user_id, COUNT(*) AS friend_rated_venues,
       COUNT(own.user_id) AS rated_by_user,
       COUNT(*) FILTER (WHERE a.rating >= 3.5 AND own.user_id IS NULL) AS recommendable
FROM a LEFT JOIN own ON own.user_id = a.user_id AND own.venue_id = a.venue_id
GROUP BY a.user_id
