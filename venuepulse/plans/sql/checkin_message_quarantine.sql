-- Messages that give no check-in, with raw text and reason.
{live_checkins}
SELECT topic_partition, message_offset, raw, reason FROM tagged WHERE reason IS NOT NULL
