-- Per ten-minute window and user, top 10 venues by distinct followed people checked in, then check-ins.
{live_checkins}
, e AS (SELECT DISTINCT friend_id, user_id FROM friendships),
j AS (
  SELECT to_timestamp(floor(epoch_us(p.created_at) / 600000000) * 600) AS window_start, e.user_id, p.venue_id, p.user_id AS friend
  FROM p JOIN e ON e.friend_id = p.user_id WHERE p.created_at IS NOT NULL
), a AS (SELECT window_start, user_id, venue_id, COUNT(DISTINCT friend) AS friends, COUNT(*) AS checkins FROM j GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY window_start, user_id ORDER BY friends DESC, checkins DESC, venue_id) AS rk FROM a)
SELECT window_start, user_id, CAST(rk AS INTEGER) AS rank, venue_id, friends, checkins FROM k WHERE rk <= 10
