-- Traffic, audience, rating and crowd tier for every venue.
WITH t AS (
  SELECT venue_id, COUNT(*) AS visits, COUNT(DISTINCT user_id) AS visitors FROM checkins GROUP BY venue_id
), cur AS (
  SELECT user_id, venue_id, rating FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, venue_id
      ORDER BY rated_at DESC, (rating IS NOT NULL) DESC, rating DESC NULLS LAST) AS rn
    FROM ratings) x
  WHERE rn = 1
), s AS (
  SELECT venue_id, COUNT(*) AS raters, AVG(rating) AS mean_rating
  FROM cur WHERE rating BETWEEN 1 AND 5 GROUP BY venue_id
)
SELECT v.venue_id,
       NULLIF(lower(trim(v.category, ' ' || chr(9) || chr(13) || chr(10))), '') AS category_key,
       COALESCE(t.visits, 0) AS visits, COALESCE(t.visitors, 0) AS visitors,
       COALESCE(s.raters, 0) AS raters, s.mean_rating,
       CAST(CASE WHEN COALESCE(t.visits, 0) < 10 THEN 0 WHEN t.visits < 100 THEN 1 WHEN t.visits < 200 THEN 2
                 WHEN t.visits < 400 THEN 3 WHEN t.visits < 800 THEN 4 ELSE 5 END AS INTEGER) AS tier
FROM venues v LEFT JOIN t ON t.venue_id = v.venue_id LEFT JOIN s ON s.venue_id = v.venue_id
