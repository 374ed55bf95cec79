-- How long passages at each camera last, by the UTC day on which they began.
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
), spans AS (
  SELECT cameraId, CAST(first_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, deviceId,
         (epoch_us(last_ts) - epoch_us(first_ts)) / 1e6 AS seconds
  FROM passages
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY cameraId, event_date ORDER BY seconds) AS upto,
         count(*) OVER (PARTITION BY cameraId, event_date) AS total
  FROM spans
)
SELECT cameraId, event_date, count(*) AS passages, count(DISTINCT deviceId) AS devices,
       min(seconds) FILTER (upto * 100 >= total * 50) AS p50_seconds,
       min(seconds) FILTER (upto * 100 >= total * 90) AS p90_seconds, max(seconds) AS max_seconds
FROM ranked GROUP BY cameraId, event_date
