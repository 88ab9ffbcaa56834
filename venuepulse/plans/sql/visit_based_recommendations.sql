-- The ten unvisited venues most similar to those a user has visited.
WITH v AS (
  SELECT DISTINCT user_id, venue_id FROM checkins
), n AS (
  SELECT venue_id, COUNT(*) AS visitors FROM v GROUP BY 1
), p AS (
  SELECT a.venue_id, b.venue_id AS other_venue_id, COUNT(*) AS shared
  FROM v a JOIN v b ON a.user_id = b.user_id AND a.venue_id <> b.venue_id GROUP BY 1, 2
), s AS (
  SELECT p.*, shared / CAST(x.visitors + y.visitors - shared AS DOUBLE) AS similarity
  FROM p JOIN n x ON x.venue_id = p.venue_id JOIN n y ON y.venue_id = p.other_venue_id
), k AS (
  SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY similarity DESC, other_venue_id) AS rk FROM s
), o AS (
  SELECT v.user_id, k.other_venue_id AS venue_id, SUM(k.similarity) AS score
  FROM v JOIN k ON k.venue_id = v.venue_id AND k.rk <= 10
  WHERE NOT EXISTS (SELECT 1 FROM v w WHERE w.user_id = v.user_id AND w.venue_id = k.other_venue_id) GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, venue_id) AS rk FROM o
)
SELECT user_id, CAST(rk AS INTEGER) AS rank, venue_id, score FROM r WHERE rk <= 10
