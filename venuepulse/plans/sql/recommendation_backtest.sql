-- Later visits to recommendations made before 2025-07-01 UTC: by friend averages, and the busiest unrated venues.
WITH past AS (
  SELECT * FROM ratings WHERE rated_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
), a AS (
  SELECT f.user_id, r.venue_id, AVG(r.rating) AS rating
  FROM friendships f JOIN past r ON r.user_id = f.friend_id GROUP BY 1, 2
), friends AS (
  SELECT user_id, venue_id, row_number() OVER (PARTITION BY user_id ORDER BY round(rating, 9) DESC, venue_id) AS rk
  FROM a WHERE rating >= 3.5 AND NOT EXISTS (SELECT 1 FROM past p WHERE p.user_id = a.user_id AND p.venue_id = a.venue_id)
), b AS (
  SELECT venue_id, COUNT(*) AS visits FROM checkins WHERE created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY 1
), popular AS (
  SELECT u.user_id, b.venue_id, row_number() OVER (PARTITION BY u.user_id ORDER BY visits DESC, b.venue_id) AS rk
  FROM (SELECT DISTINCT user_id FROM friends) u CROSS JOIN b
  WHERE NOT EXISTS (SELECT 1 FROM past p WHERE p.user_id = u.user_id AND p.venue_id = b.venue_id)
), made AS (
  SELECT 'friends' AS method, * FROM friends WHERE rk <= 10 UNION ALL SELECT 'popular', * FROM popular WHERE rk <= 10
), later AS (
  SELECT DISTINCT user_id, venue_id FROM checkins WHERE created_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
)
SELECT method, CAST(rk AS INTEGER) AS rank, COUNT(*) AS recommendations, COUNT(l.user_id) AS hits,
       COUNT(l.user_id) / CAST(COUNT(*) AS DOUBLE) AS hit_rate
FROM made m LEFT JOIN later l ON l.user_id = m.user_id AND l.venue_id = m.venue_id GROUP BY 1, 2
