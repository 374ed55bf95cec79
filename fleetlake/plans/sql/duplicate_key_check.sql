-- Keys held by more than one row of a feed, with the number of distinct ids.
WITH k AS (
  SELECT 'vehicle' AS feed, deviceId, "timestamp", id FROM vehicle_feed
  UNION ALL SELECT 'gps', deviceId, "timestamp", id FROM gps_feed
  UNION ALL SELECT 'traffic', deviceId, "timestamp", id FROM traffic_feed
  UNION ALL SELECT 'weather', deviceId, "timestamp", id FROM weather_feed
  UNION ALL SELECT 'emergency', deviceId, "timestamp", id FROM emergency_feed
)
SELECT feed, deviceId, "timestamp", count(*) AS "rows", count(DISTINCT id) AS distinct_ids
FROM k WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY feed, deviceId, "timestamp"
HAVING count(*) > 1
