-- Typed check-ins of the valid messages, as the ingested table holds them.
{live_checkins}
SELECT * FROM p
