-- Distinct followers, followed ids and mutual friendships per id, self loops ignored.
WITH e AS (SELECT DISTINCT friend_id, user_id FROM friendships WHERE friend_id <> user_id),
ids AS (SELECT friend_id AS id FROM e UNION SELECT user_id FROM e),
fo AS (SELECT friend_id AS id, COUNT(*) AS n FROM e GROUP BY 1),
fg AS (SELECT user_id AS id, COUNT(*) AS n FROM e GROUP BY 1),
mu AS (
  SELECT a.user_id AS id, COUNT(*) AS n
  FROM e a JOIN e b ON a.friend_id = b.user_id AND a.user_id = b.friend_id
  GROUP BY 1
)
SELECT ids.id AS user_id, COALESCE(fo.n, 0) AS followers, COALESCE(fg.n, 0) AS following,
       COALESCE(mu.n, 0) AS mutual
FROM ids LEFT JOIN fo USING (id) LEFT JOIN fg USING (id) LEFT JOIN mu USING (id)
