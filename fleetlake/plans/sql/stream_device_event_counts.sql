-- Messages and latest decodable event time per feed topic and deviceId.
WITH m AS (
  SELECT topic, t, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object
  FROM (SELECT *, try(decode(value)) AS t FROM feed_messages
        WHERE topic IN ('vehicle_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data'))
), e AS (
  SELECT topic,
         CASE WHEN is_object THEN CASE json_type(t, '$.deviceId') WHEN 'VARCHAR' THEN json_extract_string(t, '$.deviceId')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.deviceId') AS VARCHAR) END END AS deviceId,
         CASE WHEN is_object THEN CASE json_type(t, '$.timestamp')
              WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(t, '$.timestamp'), '(Z|[+-]\d{2}:?\d{2})$')
                                       THEN TRY_CAST(json_extract_string(t, '$.timestamp') AS TIMESTAMPTZ)
                                       ELSE TRY_CAST(json_extract_string(t, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END
              WHEN 'BIGINT' THEN to_timestamp(CAST(json_extract(t, '$.timestamp') AS BIGINT))
              WHEN 'UBIGINT' THEN to_timestamp(CAST(json_extract(t, '$.timestamp') AS BIGINT)) END END AS event_ts
  FROM m
)
SELECT topic, deviceId, count(*) AS messages, max(event_ts) AS last_event_ts FROM e GROUP BY topic, deviceId
