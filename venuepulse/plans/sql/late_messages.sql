-- Check-ins received more than a minute after they were created.
{live_checkins}
SELECT topic_partition, message_offset, checkin_id, created_at, received_at,
       (epoch_us(received_at) - epoch_us(created_at)) / 1000000.0 AS lateness_seconds
FROM p WHERE created_at IS NOT NULL AND (epoch_us(received_at) - epoch_us(created_at)) / 1000000.0 > 60
