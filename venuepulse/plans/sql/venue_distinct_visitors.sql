-- Distinct users per venue id.
SELECT venue_id, COUNT(DISTINCT user_id) AS visitors FROM checkins GROUP BY venue_id
