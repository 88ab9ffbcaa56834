-- Distinct check-ins and venues, first and last check-in per user.
SELECT user_id, COUNT(DISTINCT checkin_id) AS checkins, COUNT(DISTINCT venue_id) AS venues,
       MIN(created_at) AS first_at, MAX(created_at) AS last_at
FROM checkins GROUP BY user_id
