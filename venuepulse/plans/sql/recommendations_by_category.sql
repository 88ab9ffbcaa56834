-- Top 10 unrated known venues per user and normalised category by friend average of at least 3.5.
WITH a AS (
  SELECT f.user_id, r.venue_id, AVG(r.rating) AS rating
  FROM friendships f JOIN ratings r ON r.user_id = f.friend_id
  GROUP BY f.user_id, r.venue_id
), c AS (
  SELECT a.*, NULLIF(lower(trim(v.category, ' ' || chr(9) || chr(13) || chr(10))), '') AS category_key
  FROM a JOIN venues v ON v.venue_id = a.venue_id
  WHERE a.rating IS NOT NULL AND a.rating >= 3.5
    AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = a.user_id AND r.venue_id = a.venue_id)
), k AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, category_key ORDER BY round(rating, 9) DESC, venue_id) AS rk FROM c
)
SELECT user_id, category_key, CAST(rk AS INTEGER) AS rank, venue_id, rating FROM k WHERE rk <= 10
