-- Check-ins per venue and UTC hour of day.
SELECT venue_id, CAST(hour(timezone('UTC', created_at)) AS INTEGER) AS hour, COUNT(*) AS visits
FROM checkins GROUP BY 1, 2
