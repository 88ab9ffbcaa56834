-- Check-ins at venue ids missing from the venue table, per venue id.
SELECT venue_id, COUNT(*) AS checkins, COUNT(DISTINCT user_id) AS users,
       MIN(created_at) AS first_at, MAX(created_at) AS last_at
FROM checkins
WHERE venue_id NOT IN (SELECT venue_id FROM venues)
GROUP BY venue_id
