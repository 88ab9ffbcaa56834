-- Known venues per crowd tier by check-in rows; empty tiers count 0.
WITH v AS (
  SELECT venue_id, COUNT(*) AS visits FROM checkins
  WHERE venue_id IN (SELECT venue_id FROM venues) GROUP BY venue_id
), t AS (
  SELECT CASE WHEN visits < 10 THEN 0 WHEN visits < 100 THEN 1 WHEN visits < 200 THEN 2
              WHEN visits < 400 THEN 3 WHEN visits < 800 THEN 4 ELSE 5 END AS tier
  FROM v
)
SELECT CAST(g.tier AS INTEGER) AS tier, COUNT(t.tier) AS venues
FROM (SELECT unnest(range(6)) AS tier) g LEFT JOIN t ON t.tier = g.tier
GROUP BY g.tier
