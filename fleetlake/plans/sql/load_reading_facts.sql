-- Per UTC event date of the exactly aligned readings: readings, devices and
-- readings that carry an incident.
WITH v AS (SELECT DISTINCT * FROM vehicle_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
     g AS (SELECT DISTINCT * FROM gps_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
     t AS (SELECT DISTINCT * FROM traffic_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
     w AS (SELECT DISTINCT * FROM weather_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
     e AS (SELECT DISTINCT * FROM emergency_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
facts AS (
  SELECT v.deviceId, v."timestamp", e.type AS emergency_type
  FROM v
  JOIN g ON v.deviceId = g.deviceId AND v."timestamp" = g."timestamp"
  JOIN t ON v.deviceId = t.deviceId AND v."timestamp" = t."timestamp"
  JOIN w ON v.deviceId = w.deviceId AND v."timestamp" = w."timestamp"
  JOIN e ON v.deviceId = e.deviceId AND v."timestamp" = e."timestamp"
)
SELECT CAST(make_timestamptz(CAST(floor(epoch_us("timestamp") / 86400000000) AS BIGINT) * 86400000000) AT TIME ZONE 'UTC' AS DATE) AS event_date,
       count(*) AS readings, count(DISTINCT deviceId) AS devices,
       count(*) FILTER (WHERE emergency_type IS NOT NULL AND emergency_type <> 'None') AS incidents
FROM facts GROUP BY 1
