-- p: the valid check-ins of the message feed.
WITH m AS (
  SELECT topic_partition, message_offset, received_at, decode(payload) AS raw FROM checkin_messages
), f AS (
  SELECT *, string_split(raw, '|') AS parts FROM m
), s AS (
  SELECT *,
         trim(parts[1], ' ' || chr(9) || chr(13) || chr(10)) AS f0,
         trim(parts[2], ' ' || chr(9) || chr(13) || chr(10)) AS f1,
         trim(parts[3], ' ' || chr(9) || chr(13) || chr(10)) AS f2,
         trim(parts[4], ' ' || chr(9) || chr(13) || chr(10)) AS f3,
         trim(parts[5], ' ' || chr(9) || chr(13) || chr(10)) AS f4,
         trim(parts[6], ' ' || chr(9) || chr(13) || chr(10)) AS f5
  FROM f
), t AS (
  SELECT topic_partition, message_offset, received_at, raw, len(parts) AS n_fields,
         CASE WHEN regexp_full_match(f0, '[+-]?[0-9]+') THEN TRY_CAST(f0 AS BIGINT) END AS checkin_id,
         CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS venue_id,
         CASE WHEN regexp_full_match(f3, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f3 AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(f4, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f4 AS DOUBLE) END AS longitude,
         CASE WHEN regexp_full_match(f5, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN timezone('UTC', try_strptime(f5, '%Y-%m-%d %H:%M:%S'))
              WHEN regexp_full_match(f5, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN timezone('UTC', try_strptime(f5, '%Y-%m-%dT%H:%M:%SZ')) END AS created_at
  FROM s
), tagged AS (
  SELECT *, CASE WHEN NOT regexp_matches(raw, '[^ \t\r\n]') THEN 'blank'
                 WHEN n_fields < 3 THEN 'short'
                 WHEN checkin_id IS NULL OR user_id IS NULL OR venue_id IS NULL THEN 'bad_id' END AS reason
  FROM t
), p AS (
  SELECT topic_partition, message_offset, received_at, checkin_id, user_id, venue_id, latitude, longitude, created_at
  FROM tagged WHERE reason IS NULL
)
