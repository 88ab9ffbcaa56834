-- Per user, top 10 known venues per category by check-ins of followed people.
WITH e AS (SELECT DISTINCT friend_id, user_id FROM friendships),
fv AS (
  SELECT e.user_id, c.venue_id, COUNT(*) AS friend_visits
  FROM e JOIN checkins c ON c.user_id = e.friend_id
  WHERE c.venue_id IN (SELECT venue_id FROM venues)
  GROUP BY 1, 2
), j AS (
  SELECT fv.*, NULLIF(lower(trim(v.category, ' ' || chr(9) || chr(13) || chr(10))), '') AS category_key
  FROM fv JOIN venues v ON v.venue_id = fv.venue_id
), k AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, category_key ORDER BY friend_visits DESC, venue_id) AS rk FROM j
)
SELECT user_id, category_key, CAST(rk AS INTEGER) AS rank, venue_id, friend_visits FROM k WHERE rk <= 10
