-- Wide readings: the five feeds inner-joined on (deviceId, timestamp).
WITH v AS (SELECT DISTINCT * FROM vehicle_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
     g AS (SELECT DISTINCT * FROM gps_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
     t AS (SELECT DISTINCT * FROM traffic_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
     w AS (SELECT DISTINCT * FROM weather_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
     e AS (SELECT DISTINCT * FROM emergency_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT v.deviceId, v."timestamp",
       v.id AS vehicle_id, v.location AS vehicle_location, v.speed AS vehicle_speed,
       v.direction AS vehicle_direction, v.make AS vehicle_make, v.model AS vehicle_model,
       v.year AS vehicle_year, v.fuelType AS vehicle_fuelType,
       g.id AS gps_id, g.speed AS gps_speed, g.direction AS gps_direction, g.vehicleType AS gps_vehicleType,
       t.id AS traffic_id, t.cameraId AS traffic_cameraId, t.location AS traffic_location,
       t.snapshot AS traffic_snapshot,
       w.id AS weather_id, w.location AS weather_location, w.temperature AS weather_temperature,
       w.weatherCondition AS weather_weatherCondition, w.precipitation AS weather_precipitation,
       w.windSpeed AS weather_windSpeed, w.humidity AS weather_humidity,
       w.airQualityIndex AS weather_airQualityIndex,
       e.id AS emergency_id, e.incidentId AS emergency_incidentId, e.type AS emergency_type,
       e.location AS emergency_location, e.status AS emergency_status, e.description AS emergency_description
FROM v
JOIN g ON v.deviceId = g.deviceId AND v."timestamp" = g."timestamp"
JOIN t ON v.deviceId = t.deviceId AND v."timestamp" = t."timestamp"
JOIN w ON v.deviceId = w.deviceId AND v."timestamp" = w."timestamp"
JOIN e ON v.deviceId = e.deviceId AND v."timestamp" = e."timestamp"
