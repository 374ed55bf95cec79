-- Driving sessions per vehicle, split where consecutive events are more than
-- fifteen minutes apart.
WITH v AS (SELECT DISTINCT * FROM vehicle_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
gaps AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY deviceId ORDER BY "timestamp", id) AS prev_ts FROM v
), numbered AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR "timestamp" - prev_ts > INTERVAL 15 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY deviceId ORDER BY "timestamp", id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM gaps
)
SELECT deviceId, min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*) AS events, avg(speed) AS avg_speed
FROM numbered GROUP BY deviceId, s
