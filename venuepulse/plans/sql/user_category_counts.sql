-- Friend rating rows at known venues per user and normalised category.
SELECT f.user_id,
       NULLIF(lower(trim(v.category, ' ' || chr(9) || chr(13) || chr(10))), '') AS category_key,
       COUNT(*) AS rows
FROM friendships f
JOIN ratings r ON r.user_id = f.friend_id
JOIN venues v ON v.venue_id = r.venue_id
GROUP BY 1, 2
