-- Distinct directed edges between two different known members.
SELECT DISTINCT friend_id, user_id
FROM friendships
WHERE friend_id <> user_id
  AND friend_id IN (SELECT user_id FROM members)
  AND user_id IN (SELECT user_id FROM members)
