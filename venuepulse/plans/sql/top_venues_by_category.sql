-- Top 10 known venues per normalised category by check-in rows.
WITH v AS (
  SELECT c.venue_id, NULLIF(lower(trim(ve.category, ' ' || chr(9) || chr(13) || chr(10))), '') AS category_key,
         COUNT(*) AS visits
  FROM checkins c JOIN venues ve ON ve.venue_id = c.venue_id
  GROUP BY 1, 2
), k AS (
  SELECT *, row_number() OVER (PARTITION BY category_key ORDER BY visits DESC, venue_id) AS rk FROM v
)
SELECT category_key, CAST(rk AS INTEGER) AS rank, venue_id, visits FROM k WHERE rk <= 10
