-- Per device and epoch-aligned two-minute window: events of each feed and the
-- latest speed, weather condition and status by (timestamp, id).
WITH ev AS (
  SELECT 'vehicle' AS feed, deviceId, "timestamp", id, speed, NULL::VARCHAR AS cond, NULL::VARCHAR AS status
    FROM (SELECT DISTINCT * FROM vehicle_feed) WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
  UNION ALL
  SELECT 'gps', deviceId, "timestamp", id, NULL, NULL, NULL
    FROM (SELECT DISTINCT * FROM gps_feed) WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
  UNION ALL
  SELECT 'traffic', deviceId, "timestamp", id, NULL, NULL, NULL
    FROM (SELECT DISTINCT * FROM traffic_feed) WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
  UNION ALL
  SELECT 'weather', deviceId, "timestamp", id, NULL, weatherCondition, NULL
    FROM (SELECT DISTINCT * FROM weather_feed) WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
  UNION ALL
  SELECT 'emergency', deviceId, "timestamp", id, NULL, NULL, status
    FROM (SELECT DISTINCT * FROM emergency_feed) WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
), bucketed AS (
  SELECT *, make_timestamptz(CAST(floor(epoch_us("timestamp") / 120000000) AS BIGINT) * 120000000) AS ws FROM ev
)
SELECT deviceId, ws AS window_start, ws + INTERVAL 2 MINUTE AS window_end,
       count(*) FILTER (WHERE feed = 'vehicle') AS vehicle_events,
       count(*) FILTER (WHERE feed = 'gps') AS gps_events,
       count(*) FILTER (WHERE feed = 'traffic') AS traffic_events,
       count(*) FILTER (WHERE feed = 'weather') AS weather_events,
       count(*) FILTER (WHERE feed = 'emergency') AS emergency_events,
       first(speed ORDER BY "timestamp" DESC, id DESC) FILTER (WHERE feed = 'vehicle') AS last_speed,
       first(cond ORDER BY "timestamp" DESC, id DESC) FILTER (WHERE feed = 'weather') AS last_weatherCondition,
       first(status ORDER BY "timestamp" DESC, id DESC) FILTER (WHERE feed = 'emergency') AS last_status
FROM bucketed
GROUP BY deviceId, ws
