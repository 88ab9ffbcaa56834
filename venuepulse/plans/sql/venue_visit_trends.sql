-- Check-ins per venue and UTC week (from Monday), with the previous calendar week's count and the change.
WITH w AS (
  SELECT CAST(date_trunc('week', timezone('UTC', created_at)) AS DATE) AS week_start, venue_id, COUNT(*) AS visits
  FROM checkins GROUP BY 1, 2
)
SELECT w.week_start, w.venue_id, w.visits, COALESCE(p.visits, 0) AS previous_visits,
       w.visits - COALESCE(p.visits, 0) AS change
FROM w LEFT JOIN w p ON p.venue_id = w.venue_id AND p.week_start = w.week_start - INTERVAL 7 DAY
