-- Current rating per user and venue: latest event, then non-null, then higher score.
SELECT user_id, venue_id, rating, rated_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, venue_id
    ORDER BY rated_at DESC, (rating IS NOT NULL) DESC, rating DESC NULLS LAST) AS rn
  FROM ratings
) t
WHERE rn = 1
