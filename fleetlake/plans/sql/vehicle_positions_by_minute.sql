-- Where each vehicle was at every full minute, between reports at most 15 minutes apart.
WITH located AS (
  SELECT deviceId, epoch_us("timestamp") AS t, id,
         CASE WHEN ok THEN CAST(json_extract(location, '$[0]') AS DOUBLE) END AS lat,
         CASE WHEN ok THEN CAST(json_extract(location, '$[1]') AS DOUBLE) END AS lon
  FROM (SELECT *, CASE WHEN json_valid(location) THEN coalesce(json_type(location) = 'ARRAY'
                  AND json_array_length(location) = 2
                  AND json_type(location, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                  AND json_type(location, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) ELSE false END AS ok
        FROM vehicle_feed WHERE id IS NOT NULL AND deviceId IS NOT NULL AND "timestamp" IS NOT NULL)
), reports AS (
  SELECT deviceId, t, max_by(lat, id) AS lat, max_by(lon, id) AS lon
  FROM located WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY deviceId, t
), steps AS (
  SELECT *, lead(t) OVER w AS t2, lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2
  FROM reports WINDOW w AS (PARTITION BY deviceId ORDER BY t)
), minutes AS (
  SELECT *, unnest(range((t // 60000000 + 1) * 60000000, t2, 60000000)) AS m FROM steps WHERE t2 - t <= 900000000
)
SELECT deviceId, make_timestamptz(t) AS "minute", lat AS latitude, lon AS longitude, 0.0::DOUBLE AS gap_seconds
FROM reports WHERE t % 60000000 = 0
UNION ALL
SELECT deviceId, make_timestamptz(m), lat + (lat2 - lat) * ((m - t) / (t2 - t)), lon + (lon2 - lon) * ((m - t) / (t2 - t)), (t2 - t) / 1e6
FROM minutes
