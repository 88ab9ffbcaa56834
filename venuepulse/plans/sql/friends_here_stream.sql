-- For each arrival, the followed people whose stay at the same venue covers that moment.
{live_checkins}
, o AS (
  SELECT user_id, venue_id, created_at,
         lead(created_at) OVER (PARTITION BY user_id ORDER BY created_at, checkin_id, venue_id) AS nxt
  FROM p WHERE created_at IS NOT NULL
), stays AS (
  SELECT user_id, venue_id, created_at AS since,
         least(COALESCE(nxt, created_at + INTERVAL 2 HOUR), created_at + INTERVAL 2 HOUR) AS until
  FROM o
), e AS (SELECT DISTINCT friend_id, user_id FROM friendships WHERE friend_id <> user_id)
SELECT me.user_id, me.since AS arrived_at, e.friend_id, me.venue_id, they.since AS friend_since
FROM stays AS me JOIN e ON e.user_id = me.user_id
JOIN stays AS they ON they.user_id = e.friend_id AND they.venue_id = me.venue_id
WHERE me.until > me.since AND they.since <= me.since AND me.since < they.until
