-- Unordered pairs of distinct users who follow each other.
SELECT DISTINCT least(a.friend_id, a.user_id) AS user_a, greatest(a.friend_id, a.user_id) AS user_b
FROM friendships a
JOIN friendships b ON a.friend_id = b.user_id AND a.user_id = b.friend_id
WHERE a.friend_id <> a.user_id
