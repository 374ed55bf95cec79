-- Keys present in at least one feed but not in all five.
WITH k AS (
  SELECT DISTINCT deviceId, "timestamp", 'vehicle' AS feed FROM vehicle_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
  UNION ALL SELECT DISTINCT deviceId, "timestamp", 'gps' FROM gps_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
  UNION ALL SELECT DISTINCT deviceId, "timestamp", 'traffic' FROM traffic_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
  UNION ALL SELECT DISTINCT deviceId, "timestamp", 'weather' FROM weather_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
  UNION ALL SELECT DISTINCT deviceId, "timestamp", 'emergency' FROM emergency_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
), g AS (
  SELECT deviceId, "timestamp", list(feed) AS feeds FROM k GROUP BY deviceId, "timestamp"
)
SELECT deviceId, "timestamp", CAST(len(feeds) AS INTEGER) AS feeds_present,
       list_filter(['vehicle', 'gps', 'traffic', 'weather', 'emergency'], lambda f: NOT list_contains(feeds, f)) AS missing
FROM g
WHERE len(feeds) < 5
