-- Latest position and speed per vehicle over landed events and decoded
-- backlog events, by (timestamp, id) with NULL id lowest.
WITH m AS (
  SELECT t, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object
  FROM (SELECT *, try(decode(value)) AS t FROM feed_messages WHERE topic = 'vehicle_data')
), backlog AS (
  SELECT
    CASE WHEN is_object THEN CASE json_type(t, '$.id') WHEN 'VARCHAR' THEN json_extract_string(t, '$.id')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.id') AS VARCHAR) END END AS id,
    CASE WHEN is_object THEN CASE json_type(t, '$.deviceId') WHEN 'VARCHAR' THEN json_extract_string(t, '$.deviceId')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.deviceId') AS VARCHAR) END END AS deviceId,
    CASE WHEN is_object THEN CASE json_type(t, '$.timestamp')
         WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(t, '$.timestamp'), '(Z|[+-]\d{2}:?\d{2})$')
                                  THEN TRY_CAST(json_extract_string(t, '$.timestamp') AS TIMESTAMPTZ)
                                  ELSE TRY_CAST(json_extract_string(t, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END
         WHEN 'BIGINT' THEN to_timestamp(CAST(json_extract(t, '$.timestamp') AS BIGINT))
         WHEN 'UBIGINT' THEN to_timestamp(CAST(json_extract(t, '$.timestamp') AS BIGINT)) END END AS "timestamp",
    CASE WHEN is_object THEN CASE json_type(t, '$.location') WHEN 'VARCHAR' THEN json_extract_string(t, '$.location')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.location') AS VARCHAR) END END AS location,
    CASE WHEN is_object AND json_type(t, '$.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract(t, '$.speed') AS DOUBLE) END AS speed
  FROM m
), ev AS (
  SELECT id, deviceId, "timestamp", location, speed FROM vehicle_feed
  UNION ALL SELECT * FROM backlog
), latest AS (
  SELECT deviceId, max("timestamp") AS last_ts,
         first(location ORDER BY "timestamp" DESC, id DESC NULLS LAST) AS location,
         first(speed ORDER BY "timestamp" DESC, id DESC NULLS LAST) AS speed
  FROM ev WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY deviceId
), pos AS (
  SELECT *, CASE WHEN json_valid(location) THEN coalesce(json_type(location) = 'ARRAY'
                 AND json_array_length(location) = 2
                 AND json_type(location, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 AND json_type(location, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) ELSE false END AS ok
  FROM latest
)
SELECT deviceId, last_ts,
       CASE WHEN ok THEN CAST(json_extract(location, '$[0]') AS DOUBLE) END AS latitude,
       CASE WHEN ok THEN CAST(json_extract(location, '$[1]') AS DOUBLE) END AS longitude,
       speed
FROM pos
