-- Messages per UTC minute of receipt, split into valid and rejected.
{live_checkins}
SELECT to_timestamp(floor(epoch_us(received_at) / 60000000) * 60) AS minute, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE reason IS NULL) AS valid, COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM tagged GROUP BY 1
