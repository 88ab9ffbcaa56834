-- The first message of each check-in id by receive time, partition and offset.
{live_checkins}
, k AS (
  SELECT *, row_number() OVER (PARTITION BY checkin_id ORDER BY received_at, topic_partition, message_offset) AS rn FROM p
)
SELECT topic_partition, message_offset, received_at, checkin_id, user_id, venue_id, latitude, longitude, created_at
FROM k WHERE rn = 1
