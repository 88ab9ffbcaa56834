-- Check-ins at known venues per UTC day and normalised category.
SELECT CAST(timezone('UTC', c.created_at) AS DATE) AS day,
       NULLIF(lower(trim(v.category, ' ' || chr(9) || chr(13) || chr(10))), '') AS category_key,
       COUNT(*) AS visits
FROM checkins c JOIN venues v ON v.venue_id = c.venue_id
GROUP BY 1, 2
