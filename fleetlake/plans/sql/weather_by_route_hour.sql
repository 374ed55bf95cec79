-- Weather and air quality per assigned route (NULL one group) and UTC hour.
WITH w AS (SELECT DISTINCT * FROM weather_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT d.route_id, make_timestamptz(CAST(floor(epoch_us(w."timestamp") / 3600000000) AS BIGINT) * 3600000000) AS hour,
       count(*) AS readings, avg(w.temperature) AS avg_temperature, max(w.precipitation) AS max_precipitation,
       avg(w.airQualityIndex) AS avg_air_quality, max(w.windSpeed) AS max_wind
FROM w LEFT JOIN devices d ON w.deviceId = d.deviceId
GROUP BY 1, 2
