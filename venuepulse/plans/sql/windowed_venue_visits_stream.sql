-- Visits per venue in one-minute event-time windows.
{live_checkins}
SELECT to_timestamp(floor(epoch_us(created_at) / 60000000) * 60) AS window_start, venue_id, COUNT(*) AS visits
FROM p WHERE created_at IS NOT NULL GROUP BY 1, 2
