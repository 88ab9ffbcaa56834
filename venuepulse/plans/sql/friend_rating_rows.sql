-- Every rating by every friend of every user, one row per edge and rating.
SELECT f.friend_id, f.user_id, r.venue_id, r.rating
FROM friendships f JOIN ratings r ON r.user_id = f.friend_id
