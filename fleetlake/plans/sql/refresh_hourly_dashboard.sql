-- Per UTC hour: what the lake and the new events of the backlog show, and whether the backlog added any.
WITH m AS (
  SELECT topic, "partition", "offset", t
  FROM (SELECT *, try(decode(value)) AS t FROM feed_messages
        WHERE topic IN ('vehicle_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data'))
  WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END
), text AS (
  SELECT topic, "partition", "offset", t,
         json_extract_string(t, '$.id') AS id, json_extract_string(t, '$.deviceId') AS deviceId,
         json_extract_string(t, '$.incidentId') AS incidentId, json_extract_string(t, '$.type') AS type,
         json_extract_string(t, '$.timestamp') AS ts, json_type(t, '$.timestamp') AS ts_type,
         CASE WHEN json_type(t, '$.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(t, '$.speed') AS DOUBLE) END AS speed,
         CASE WHEN json_type(t, '$.airQualityIndex') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(t, '$.airQualityIndex') AS DOUBLE) END AS air
  FROM m
), decoded AS (
  SELECT topic, "partition", "offset", id, deviceId, incidentId, type, speed, air,
         CASE WHEN ts_type = 'VARCHAR' AND regexp_matches(ts, '(Z|[+-]\d{2}:?\d{2})$') THEN TRY_CAST(ts AS TIMESTAMPTZ)
              WHEN ts_type = 'VARCHAR' THEN TRY_CAST(ts AS TIMESTAMP) AT TIME ZONE 'UTC'
              WHEN ts_type IN ('BIGINT', 'UBIGINT') THEN to_timestamp(CAST(ts AS BIGINT)) END AS "timestamp"
  FROM text
), lake AS (
  SELECT 'vehicle_data' AS topic, id, deviceId, "timestamp", speed, NULL::DOUBLE AS air, NULL AS incidentId, NULL AS type
  FROM (SELECT DISTINCT * FROM vehicle_feed)
  UNION ALL SELECT 'gps_data', id, deviceId, "timestamp", NULL, NULL, NULL, NULL FROM (SELECT DISTINCT * FROM gps_feed)
  UNION ALL SELECT 'traffic_data', id, deviceId, "timestamp", NULL, NULL, NULL, NULL FROM (SELECT DISTINCT * FROM traffic_feed)
  UNION ALL SELECT 'weather_data', id, deviceId, "timestamp", NULL, airQualityIndex, NULL, NULL FROM (SELECT DISTINCT * FROM weather_feed)
  UNION ALL SELECT 'emergency_data', id, deviceId, "timestamp", NULL, NULL, incidentId, type FROM (SELECT DISTINCT * FROM emergency_feed)
), added AS (
  SELECT topic, id, deviceId, "timestamp", speed, air, incidentId, type
  FROM decoded d
  WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lake l WHERE l.topic = d.topic AND l.id = d.id)
  QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY "partition", "offset") = 1
), both_parts AS (
  SELECT *, false AS fresh FROM lake UNION ALL SELECT *, true FROM added
)
SELECT date_trunc('hour', "timestamp") AS hour,
       count(DISTINCT deviceId) FILTER (topic = 'vehicle_data') AS vehicles,
       avg(speed) FILTER (topic = 'vehicle_data') AS avg_speed,
       count(*) FILTER (topic = 'traffic_data') AS sightings,
       avg(air) FILTER (topic = 'weather_data') AS avg_air_quality,
       count(DISTINCT incidentId) FILTER (topic = 'emergency_data' AND lower(trim(type, E' \t\r\n')) <> 'none') AS incidents,
       bool_or(fresh) AS refreshed
FROM both_parts WHERE "timestamp" IS NOT NULL GROUP BY 1
