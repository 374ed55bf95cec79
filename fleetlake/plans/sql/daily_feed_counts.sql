-- Rows, distinct ids and devices per feed and UTC event date (NULL one group).
WITH r AS (
  SELECT 'vehicle' AS feed, "timestamp", id, deviceId FROM vehicle_feed
  UNION ALL SELECT 'gps', "timestamp", id, deviceId FROM gps_feed
  UNION ALL SELECT 'traffic', "timestamp", id, deviceId FROM traffic_feed
  UNION ALL SELECT 'weather', "timestamp", id, deviceId FROM weather_feed
  UNION ALL SELECT 'emergency', "timestamp", id, deviceId FROM emergency_feed
)
SELECT feed,
       CAST(make_timestamptz(CAST(floor(epoch_us("timestamp") / 86400000000) AS BIGINT) * 86400000000) AT TIME ZONE 'UTC' AS DATE) AS event_date,
       count(*) AS "rows", count(DISTINCT id) AS distinct_ids, count(DISTINCT deviceId) AS devices
FROM r GROUP BY 1, 2
