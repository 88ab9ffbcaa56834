-- For each stream check-in, its user's recommendations except the venue entered.
{live_checkins}
, a AS (
  SELECT f.user_id, r.venue_id, AVG(r.rating) AS rating
  FROM friendships f JOIN ratings r ON r.user_id = f.friend_id GROUP BY f.user_id, r.venue_id
), c AS (
  SELECT * FROM a WHERE rating IS NOT NULL AND rating >= 3.5
    AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = a.user_id AND r.venue_id = a.venue_id)
), k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(rating, 9) DESC, venue_id) AS rk FROM c),
recs AS (SELECT user_id, venue_id, CAST(rk AS INTEGER) AS rank FROM k WHERE rk <= 10)
SELECT p.topic_partition, p.message_offset, p.checkin_id, p.user_id, recs.venue_id, recs.rank
FROM p JOIN recs ON recs.user_id = p.user_id WHERE recs.venue_id <> p.venue_id
