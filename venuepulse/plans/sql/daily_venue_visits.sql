-- Check-ins per venue and UTC day.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, venue_id, COUNT(*) AS visits
FROM checkins GROUP BY 1, 2
