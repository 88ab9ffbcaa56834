-- Where members without a full home position check in on most days.
WITH m AS (
  SELECT user_id FROM members WHERE NOT coalesce(home_latitude BETWEEN -90 AND 90 AND home_longitude BETWEEN -180 AND 180, false)
), c AS (
  SELECT DISTINCT * FROM checkins WHERE user_id IN (SELECT user_id FROM m) AND timezone('UTC', created_at) >= TIMESTAMP '2000-01-01'
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), g AS (
  SELECT user_id, floor(latitude * 8) AS y, floor(longitude * 8) AS x,
         CAST(SUM(CAST(latitude AS DECIMAL(18, 10))) AS DOUBLE) / COUNT(*) AS home_latitude,
         CAST(SUM(CAST(longitude AS DECIMAL(18, 10))) AS DOUBLE) / COUNT(*) AS home_longitude,
         COUNT(DISTINCT CAST(timezone('UTC', created_at) AS DATE)) AS days, COUNT(*) AS visits
  FROM c GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY days DESC, visits DESC, y, x) AS rk FROM g
)
SELECT user_id, home_latitude, home_longitude, days, visits FROM r WHERE rk = 1
