-- Messages more than two minutes behind the greatest event time seen earlier
-- on their topic, in arrival order (send time, partition, offset).
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp" AS sent_at, t,
         CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object
  FROM (SELECT *, try(decode(value)) AS t FROM feed_messages
        WHERE topic IN ('vehicle_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data'))
), e AS (
  SELECT topic, "partition", "offset", sent_at,
         CASE WHEN is_object THEN CASE json_type(t, '$.timestamp')
              WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(t, '$.timestamp'), '(Z|[+-]\d{2}:?\d{2})$')
                                       THEN TRY_CAST(json_extract_string(t, '$.timestamp') AS TIMESTAMPTZ)
                                       ELSE TRY_CAST(json_extract_string(t, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END
              WHEN 'BIGINT' THEN to_timestamp(CAST(json_extract(t, '$.timestamp') AS BIGINT))
              WHEN 'UBIGINT' THEN to_timestamp(CAST(json_extract(t, '$.timestamp') AS BIGINT)) END END AS event_ts
  FROM m
), marked AS (
  SELECT *, max(event_ts) OVER (PARTITION BY topic ORDER BY sent_at, "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
  FROM e
)
SELECT topic, "partition", "offset", event_ts, high_mark,
       (epoch_us(high_mark) - epoch_us(event_ts)) / 1e6 AS lateness_seconds
FROM marked
WHERE event_ts IS NOT NULL AND high_mark IS NOT NULL AND event_ts < high_mark - INTERVAL 2 MINUTE
