-- Typed check-ins of the valid messages.
{live_checkins}
SELECT * FROM p
