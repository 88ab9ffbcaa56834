-- Live check-ins per hour and venue against the historical mean for that hour of day.
{live_checkins}, h AS (
  SELECT venue_id, timezone('UTC', created_at) AS t FROM checkins WHERE timezone('UTC', created_at) >= TIMESTAMP '2000-01-01'
), u AS (
  SELECT venue_id, hour(t) AS h, COUNT(*) / CAST((SELECT COUNT(DISTINCT CAST(t AS DATE)) FROM h) AS DOUBLE) AS usual FROM h GROUP BY 1, 2
), n AS (
  SELECT date_trunc('hour', timezone('UTC', created_at)) AS t, venue_id, COUNT(*) AS visits
  FROM p WHERE created_at IS NOT NULL GROUP BY 1, 2
)
SELECT timezone('UTC', n.t) AS hour_start, n.venue_id, n.visits, coalesce(u.usual, 0) AS usual, n.visits / u.usual AS ratio
FROM n LEFT JOIN u ON u.venue_id = n.venue_id AND u.h = hour(n.t)
