-- Distinct vehicle rows at or past the destination of the device's route on
-- both axes (a quadrant test; sign(0) = 0).
WITH v AS (SELECT DISTINCT * FROM vehicle_feed),
pos AS (
  SELECT id, deviceId, "timestamp",
         CASE WHEN ok THEN CAST(json_extract(location, '$[0]') AS DOUBLE) END AS latitude,
         CASE WHEN ok THEN CAST(json_extract(location, '$[1]') AS DOUBLE) END AS longitude
  FROM (SELECT *, CASE WHEN json_valid(location) THEN coalesce(json_type(location) = 'ARRAY'
                  AND json_array_length(location) = 2
                  AND json_type(location, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                  AND json_type(location, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) ELSE false END AS ok
        FROM v)
)
SELECT p.id, p.deviceId, p."timestamp", p.latitude, p.longitude, d.route_id
FROM pos p
JOIN devices d ON p.deviceId = d.deviceId
JOIN routes r ON d.route_id = r.route_id
WHERE (p.latitude - r.dest_lat) * sign(r.dest_lat - r.origin_lat) >= 0
  AND (p.longitude - r.dest_lon) * sign(r.dest_lon - r.origin_lon) >= 0
