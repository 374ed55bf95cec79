-- Rows, NULLs per column and all-NULL rows of each lake table.
WITH vc AS (
  SELECT count(*) AS "rows",
         count(*) FILTER (WHERE id IS NULL AND deviceId IS NULL AND "timestamp" IS NULL AND location IS NULL AND speed IS NULL
                          AND direction IS NULL AND make IS NULL AND model IS NULL AND year IS NULL AND fuelType IS NULL) AS all_null_rows,
         count(*) - count(id) AS id, count(*) - count(deviceId) AS deviceId, count(*) - count("timestamp") AS "timestamp",
         count(*) - count(location) AS location, count(*) - count(speed) AS speed, count(*) - count(direction) AS direction,
         count(*) - count(make) AS make, count(*) - count(model) AS model, count(*) - count(year) AS year,
         count(*) - count(fuelType) AS fuelType
  FROM vehicle_feed
), gc AS (
  SELECT count(*) AS "rows",
         count(*) FILTER (WHERE id IS NULL AND deviceId IS NULL AND "timestamp" IS NULL AND speed IS NULL
                          AND direction IS NULL AND vehicleType IS NULL) AS all_null_rows,
         count(*) - count(id) AS id, count(*) - count(deviceId) AS deviceId, count(*) - count("timestamp") AS "timestamp",
         count(*) - count(speed) AS speed, count(*) - count(direction) AS direction,
         count(*) - count(vehicleType) AS vehicleType
  FROM gps_feed
), tc AS (
  SELECT count(*) AS "rows",
         count(*) FILTER (WHERE id IS NULL AND deviceId IS NULL AND cameraId IS NULL AND location IS NULL
                          AND "timestamp" IS NULL AND snapshot IS NULL) AS all_null_rows,
         count(*) - count(id) AS id, count(*) - count(deviceId) AS deviceId, count(*) - count(cameraId) AS cameraId,
         count(*) - count(location) AS location, count(*) - count("timestamp") AS "timestamp",
         count(*) - count(snapshot) AS snapshot
  FROM traffic_feed
), wc AS (
  SELECT count(*) AS "rows",
         count(*) FILTER (WHERE id IS NULL AND deviceId IS NULL AND location IS NULL AND "timestamp" IS NULL
                          AND temperature IS NULL AND weatherCondition IS NULL AND precipitation IS NULL
                          AND windSpeed IS NULL AND humidity IS NULL AND airQualityIndex IS NULL) AS all_null_rows,
         count(*) - count(id) AS id, count(*) - count(deviceId) AS deviceId, count(*) - count(location) AS location,
         count(*) - count("timestamp") AS "timestamp", count(*) - count(temperature) AS temperature,
         count(*) - count(weatherCondition) AS weatherCondition, count(*) - count(precipitation) AS precipitation,
         count(*) - count(windSpeed) AS windSpeed, count(*) - count(humidity) AS humidity,
         count(*) - count(airQualityIndex) AS airQualityIndex
  FROM weather_feed
), ec AS (
  SELECT count(*) AS "rows",
         count(*) FILTER (WHERE id IS NULL AND deviceId IS NULL AND incidentId IS NULL AND type IS NULL
                          AND "timestamp" IS NULL AND location IS NULL AND status IS NULL AND description IS NULL) AS all_null_rows,
         count(*) - count(id) AS id, count(*) - count(deviceId) AS deviceId, count(*) - count(incidentId) AS incidentId,
         count(*) - count(type) AS type, count(*) - count("timestamp") AS "timestamp",
         count(*) - count(location) AS location, count(*) - count(status) AS status,
         count(*) - count(description) AS description
  FROM emergency_feed
)
SELECT 'vehicle' AS feed, column_name, "rows", nulls, all_null_rows
  FROM vc UNPIVOT (nulls FOR column_name IN (id, deviceId, "timestamp", location, speed, direction, make, model, year, fuelType))
UNION ALL
SELECT 'gps', column_name, "rows", nulls, all_null_rows
  FROM gc UNPIVOT (nulls FOR column_name IN (id, deviceId, "timestamp", speed, direction, vehicleType))
UNION ALL
SELECT 'traffic', column_name, "rows", nulls, all_null_rows
  FROM tc UNPIVOT (nulls FOR column_name IN (id, deviceId, cameraId, location, "timestamp", snapshot))
UNION ALL
SELECT 'weather', column_name, "rows", nulls, all_null_rows
  FROM wc UNPIVOT (nulls FOR column_name IN (id, deviceId, location, "timestamp", temperature, weatherCondition,
                                             precipitation, windSpeed, humidity, airQualityIndex))
UNION ALL
SELECT 'emergency', column_name, "rows", nulls, all_null_rows
  FROM ec UNPIVOT (nulls FOR column_name IN (id, deviceId, incidentId, type, "timestamp", location, status, description))
