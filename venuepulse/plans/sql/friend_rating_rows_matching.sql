-- Friend rating rows of users whose decimal id contains 56627.
SELECT f.friend_id, f.user_id, r.venue_id, r.rating
FROM friendships f JOIN ratings r ON r.user_id = f.friend_id
WHERE contains(CAST(f.user_id AS VARCHAR), '56627')
