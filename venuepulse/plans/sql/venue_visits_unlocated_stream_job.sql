-- Final visits per venue id, unknown venues included.
{live_checkins}
SELECT venue_id, COUNT(*) AS visits FROM p GROUP BY venue_id
