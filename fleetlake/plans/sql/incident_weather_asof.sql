-- Each incident's first report with the latest weather of its vehicle at or
-- before it, within ten minutes.
WITH e AS (SELECT DISTINCT * FROM emergency_feed
           WHERE incidentId IS NOT NULL AND deviceId IS NOT NULL AND "timestamp" IS NOT NULL
             AND type IS DISTINCT FROM 'None'),
firsts AS (
  SELECT incidentId, first(deviceId ORDER BY "timestamp", id NULLS FIRST) AS deviceId,
         first(type ORDER BY "timestamp", id NULLS FIRST) AS type, min("timestamp") AS reported_at
  FROM e GROUP BY incidentId
),
w AS (SELECT DISTINCT * FROM weather_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
cand AS (
  SELECT f.*, w.id AS weather_id, w."timestamp" AS weather_ts, w.weatherCondition, w.temperature,
         row_number() OVER (PARTITION BY f.incidentId ORDER BY w."timestamp" DESC, w.id DESC) AS rn
  FROM firsts f LEFT JOIN w
    ON w.deviceId = f.deviceId AND w."timestamp" <= f.reported_at
   AND w."timestamp" >= f.reported_at - INTERVAL 10 MINUTE
)
SELECT incidentId, deviceId, type, reported_at, weather_id, weather_ts, weatherCondition, temperature
FROM cand WHERE rn = 1
