-- Per feed topic: messages with a decodable event time, those sent more than
-- two minutes after it, the largest delay, and those stamped after sending.
WITH m AS (
  SELECT topic, "timestamp" AS sent_at, t,
         CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object
  FROM (SELECT *, try(decode(value)) AS t FROM feed_messages
        WHERE topic IN ('vehicle_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data'))
), e AS (
  SELECT topic, sent_at,
         CASE WHEN is_object THEN CASE json_type(t, '$.timestamp')
              WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(t, '$.timestamp'), '(Z|[+-]\d{2}:?\d{2})$')
                                       THEN TRY_CAST(json_extract_string(t, '$.timestamp') AS TIMESTAMPTZ)
                                       ELSE TRY_CAST(json_extract_string(t, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END
              WHEN 'BIGINT' THEN to_timestamp(CAST(json_extract(t, '$.timestamp') AS BIGINT))
              WHEN 'UBIGINT' THEN to_timestamp(CAST(json_extract(t, '$.timestamp') AS BIGINT)) END END AS event_ts
  FROM m
), d AS (SELECT topic, (epoch_us(sent_at) - epoch_us(event_ts)) / 1e6 AS delay FROM e WHERE event_ts IS NOT NULL)
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE delay > 120) AS late,
       max(delay) AS max_delay_seconds, count(*) FILTER (WHERE delay < 0) AS negative
FROM d GROUP BY topic
