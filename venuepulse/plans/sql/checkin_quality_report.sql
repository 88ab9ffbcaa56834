-- Rows per known defect of the check-in history.
SELECT 'replay' AS issue, CAST(COUNT(*) - COUNT(DISTINCT checkin_id) AS BIGINT) AS rows FROM checkins
UNION ALL
SELECT 'unknown_venue', COUNT(*) FROM checkins WHERE venue_id NOT IN (SELECT venue_id FROM venues)
UNION ALL
SELECT 'unknown_user', COUNT(*) FROM checkins WHERE user_id NOT IN (SELECT user_id FROM members)
UNION ALL
SELECT 'missing_position', COUNT(*) FROM checkins WHERE latitude IS NULL OR longitude IS NULL
UNION ALL
SELECT 'clock_reset', COUNT(*) FROM checkins WHERE created_at < TIMESTAMPTZ '2000-01-01 00:00:00+00'
