-- Readings, devices, mean speed and active incidents per weather condition,
-- over vehicle, weather and emergency events joined on (deviceId, timestamp).
WITH v AS (SELECT DISTINCT * FROM vehicle_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
     w AS (SELECT DISTINCT * FROM weather_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
     e AS (SELECT DISTINCT * FROM emergency_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT w.weatherCondition,
       count(*) AS readings,
       count(DISTINCT v.deviceId) AS devices,
       round(CAST(avg(CAST(v.speed AS DECIMAL(28, 9))) AS DOUBLE), 6) AS avg_speed,
       count(*) FILTER (WHERE e.status = 'Active' AND e.type IS NOT NULL AND e.type <> 'None') AS active_incidents
FROM v
JOIN w ON v.deviceId = w.deviceId AND v."timestamp" = w."timestamp"
JOIN e ON v.deviceId = e.deviceId AND v."timestamp" = e."timestamp"
GROUP BY w.weatherCondition
