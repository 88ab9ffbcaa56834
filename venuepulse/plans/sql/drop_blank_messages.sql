-- Messages whose text holds a character other than white space.
SELECT topic_partition, message_offset, decode(payload) AS line
FROM checkin_messages
WHERE regexp_matches(decode(payload), '[^ \t\r\n]')
