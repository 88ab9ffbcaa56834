-- Distinct users and distinct check-in ids per UTC day.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day,
       COUNT(DISTINCT user_id) AS users, COUNT(DISTINCT checkin_id) AS checkins
FROM checkins GROUP BY 1
