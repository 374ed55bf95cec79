-- Sightings per traffic camera and UTC hour.
WITH t AS (SELECT DISTINCT * FROM traffic_feed WHERE cameraId IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT cameraId, make_timestamptz(CAST(floor(epoch_us("timestamp") / 3600000000) AS BIGINT) * 3600000000) AS hour,
       count(*) AS sightings, count(DISTINCT deviceId) AS devices,
       count(*) FILTER (WHERE snapshot IS NOT NULL AND snapshot <> '') AS with_snapshot
FROM t GROUP BY 1, 2
