-- Raters, mean and five-star count per venue over valid current ratings.
WITH cur AS (
  SELECT user_id, venue_id, rating
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, venue_id
      ORDER BY rated_at DESC, (rating IS NOT NULL) DESC, rating DESC NULLS LAST) AS rn
    FROM ratings
  ) t
  WHERE rn = 1
)
SELECT venue_id, COUNT(*) AS raters, AVG(rating) AS mean_rating, COUNT(*) FILTER (WHERE rating = 5) AS five_star
FROM cur WHERE rating BETWEEN 1 AND 5
GROUP BY venue_id
