-- Per user and friend: non-null friend ratings contributed and their mean.
SELECT f.user_id, f.friend_id, COUNT(r.rating) AS ratings, AVG(r.rating) AS mean_rating
FROM friendships f JOIN ratings r ON r.user_id = f.friend_id
GROUP BY f.user_id, f.friend_id
