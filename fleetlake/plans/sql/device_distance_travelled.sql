-- Planar distance between consecutive positions of each vehicle.
WITH v AS (SELECT DISTINCT * FROM vehicle_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
pos AS (
  SELECT id, deviceId, "timestamp",
         CAST(json_extract(location, '$[0]') AS DOUBLE) AS lat, CAST(json_extract(location, '$[1]') AS DOUBLE) AS lon
  FROM v
  WHERE CASE WHEN json_valid(location) THEN coalesce(json_type(location) = 'ARRAY' AND json_array_length(location) = 2
                 AND json_type(location, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 AND json_type(location, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) ELSE false END
), steps AS (
  SELECT *, sqrt(pow(lat - lag(lat) OVER w, 2) + pow(lon - lag(lon) OVER w, 2)) AS step
  FROM pos WINDOW w AS (PARTITION BY deviceId ORDER BY "timestamp", id)
)
SELECT deviceId, count(*) AS positions, coalesce(sum(step), 0) AS distance_deg,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM steps GROUP BY deviceId
