-- The ten accounts most often followed by those a user follows, without the ones already followed.
WITH e AS (
  SELECT DISTINCT friend_id, user_id FROM friendships WHERE friend_id <> user_id
    AND friend_id IN (SELECT user_id FROM members) AND user_id IN (SELECT user_id FROM members)
), c AS (
  SELECT a.user_id, b.friend_id AS suggested_id, COUNT(*) AS common
  FROM e a JOIN e b ON b.user_id = a.friend_id
  WHERE b.friend_id <> a.user_id AND (b.friend_id, a.user_id) NOT IN (SELECT (friend_id, user_id) FROM e) GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY common DESC, suggested_id) AS rk FROM c
)
SELECT user_id, CAST(rk AS INTEGER) AS rank, suggested_id, common FROM r WHERE rk <= 10
