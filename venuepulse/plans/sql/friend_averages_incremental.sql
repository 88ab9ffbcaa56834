-- Mean friend rating per user and venue, weighted by detail rows.
SELECT f.user_id, r.venue_id, AVG(r.rating) AS rating
FROM friendships f JOIN ratings r ON r.user_id = f.friend_id
GROUP BY f.user_id, r.venue_id
