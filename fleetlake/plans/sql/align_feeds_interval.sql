-- Vehicle events with every weather event of the same device stamped within
-- two minutes either side; unmatched vehicle events once with NULLs.
WITH v AS (SELECT DISTINCT * FROM vehicle_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
     w AS (SELECT DISTINCT * FROM weather_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT v.deviceId, v.id AS vehicle_id, v."timestamp" AS vehicle_timestamp, v.speed,
       w.id AS weather_id, w."timestamp" AS weather_timestamp, w.temperature, w.weatherCondition,
       (epoch_us(w."timestamp") - epoch_us(v."timestamp")) / 1e6 AS lag_seconds
FROM v LEFT JOIN w
  ON v.deviceId = w.deviceId
 AND w."timestamp" BETWEEN v."timestamp" - INTERVAL 2 MINUTE AND v."timestamp" + INTERVAL 2 MINUTE
