-- Check-in rows per venue id.
SELECT venue_id, COUNT(*) AS visits FROM checkins GROUP BY venue_id
