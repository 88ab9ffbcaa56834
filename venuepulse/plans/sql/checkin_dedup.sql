-- One row per check-in id.
SELECT DISTINCT checkin_id, user_id, venue_id, latitude, longitude, created_at FROM checkins
