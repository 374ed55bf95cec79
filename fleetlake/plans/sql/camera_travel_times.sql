-- How long vehicles take from one camera to the next; more than 15 minutes is a break.
WITH t AS (SELECT DISTINCT * FROM traffic_feed
           WHERE deviceId IS NOT NULL AND cameraId IS NOT NULL AND "timestamp" IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN lag(cameraId) OVER w IS NULL OR lag(cameraId) OVER w <> cameraId THEN 1 ELSE 0 END AS starts
  FROM t WINDOW w AS (PARTITION BY deviceId ORDER BY "timestamp", id)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY deviceId ORDER BY "timestamp", id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
  FROM marked
), passages AS (
  SELECT deviceId, seq, any_value(cameraId) AS cameraId, min("timestamp") AS first_ts, max("timestamp") AS last_ts
  FROM numbered GROUP BY deviceId, seq
), steps AS (
  SELECT deviceId, cameraId AS from_camera, lead(cameraId) OVER w AS to_camera,
         (epoch_us(lead(first_ts) OVER w) - epoch_us(last_ts)) / 1e6 AS seconds
  FROM passages WINDOW w AS (PARTITION BY deviceId ORDER BY seq)
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY from_camera, to_camera ORDER BY seconds) AS upto,
         count(*) OVER (PARTITION BY from_camera, to_camera) AS total
  FROM steps WHERE seconds <= 900
)
SELECT from_camera, to_camera, count(*) AS trips, count(DISTINCT deviceId) AS devices,
       min(seconds) FILTER (upto * 100 >= total * 50) AS p50_seconds,
       min(seconds) FILTER (upto * 100 >= total * 90) AS p90_seconds, min(seconds) AS min_seconds
FROM ranked GROUP BY from_camera, to_camera
