-- Incidents per weather reading, by condition and UTC hour.
WITH readings AS (
  SELECT row_number() OVER () AS reading, *,
         CASE lower(regexp_replace(weatherCondition, '^\s+|\s+$', '', 'g'))
              WHEN 'sunny' THEN 'Sunny' WHEN 'cloudy' THEN 'Cloudy' WHEN 'rain' THEN 'Rain' WHEN 'snow' THEN 'Snow'
         END AS condition,
         make_timestamptz(epoch_us("timestamp") // 3600000000 * 3600000000) AS "hour"
  FROM (SELECT DISTINCT * FROM weather_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL)
), reports AS (
  SELECT incidentId, deviceId, "timestamp" AS at,
         row_number() OVER (PARTITION BY incidentId ORDER BY "timestamp", id NULLS FIRST) AS place
  FROM (SELECT DISTINCT * FROM emergency_feed)
  WHERE incidentId IS NOT NULL AND deviceId IS NOT NULL AND "timestamp" IS NOT NULL
    AND lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) <> 'none'
), met AS (
  SELECT i.incidentId, r.reading,
         row_number() OVER (PARTITION BY i.incidentId ORDER BY r."timestamp" DESC, r.id DESC NULLS LAST) AS place
  FROM reports i JOIN readings r
    ON r.deviceId = i.deviceId AND r."timestamp" BETWEEN i.at - INTERVAL 10 MINUTE AND i.at
  WHERE i.place = 1
), begun AS (SELECT reading, count(*) AS n FROM met WHERE place = 1 GROUP BY reading)
SELECT condition AS weatherCondition, "hour", count(*) AS readings, CAST(coalesce(sum(n), 0) AS BIGINT) AS incidents,
       coalesce(sum(n), 0) / count(*) AS incident_rate
FROM readings LEFT JOIN begun USING (reading) GROUP BY condition, "hour"
