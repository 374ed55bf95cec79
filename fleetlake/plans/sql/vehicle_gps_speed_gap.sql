-- Per device: vehicle speed against GPS speed for readings joined exactly.
WITH v AS (SELECT DISTINCT * FROM vehicle_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
     g AS (SELECT DISTINCT * FROM gps_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT v.deviceId, count(*) AS pairs, count(abs(v.speed - g.speed)) AS compared,
       avg(abs(v.speed - g.speed)) AS avg_abs_gap, max(abs(v.speed - g.speed)) AS max_abs_gap
FROM v JOIN g ON v.deviceId = g.deviceId AND v."timestamp" = g."timestamp"
GROUP BY v.deviceId
