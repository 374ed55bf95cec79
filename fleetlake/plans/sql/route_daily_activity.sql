-- Vehicles, events and mean speed per assigned route (NULL one group) and UTC day.
WITH v AS (SELECT DISTINCT * FROM vehicle_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT d.route_id,
       CAST(make_timestamptz(CAST(floor(epoch_us(v."timestamp") / 86400000000) AS BIGINT) * 86400000000) AT TIME ZONE 'UTC' AS DATE) AS event_date,
       count(DISTINCT v.deviceId) AS vehicles, count(*) AS events, avg(v.speed) AS avg_speed
FROM v LEFT JOIN devices d ON v.deviceId = d.deviceId
GROUP BY 1, 2
