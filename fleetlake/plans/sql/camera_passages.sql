-- Runs of consecutive sightings of a vehicle by the same camera.
WITH t AS (SELECT DISTINCT * FROM traffic_feed
           WHERE deviceId IS NOT NULL AND cameraId IS NOT NULL AND "timestamp" IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN lag(cameraId) OVER w IS NULL OR lag(cameraId) OVER w <> cameraId THEN 1 ELSE 0 END AS starts
  FROM t WINDOW w AS (PARTITION BY deviceId ORDER BY "timestamp", id)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY deviceId ORDER BY "timestamp", id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
  FROM marked
)
SELECT deviceId, CAST(seq AS INTEGER) AS seq, any_value(cameraId) AS cameraId, min("timestamp") AS first_ts,
       max("timestamp") AS last_ts, count(*) AS sightings
FROM numbered GROUP BY deviceId, seq
