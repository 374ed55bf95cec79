-- Projection of each distinct vehicle position on its device's straight route.
WITH v AS (SELECT DISTINCT * FROM vehicle_feed),
pos AS (
  SELECT id, deviceId, "timestamp",
         CASE WHEN ok THEN CAST(json_extract(location, '$[0]') AS DOUBLE) END AS lat,
         CASE WHEN ok THEN CAST(json_extract(location, '$[1]') AS DOUBLE) END AS lon
  FROM (SELECT *, CASE WHEN json_valid(location) THEN coalesce(json_type(location) = 'ARRAY'
                  AND json_array_length(location) = 2
                  AND json_type(location, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                  AND json_type(location, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) ELSE false END AS ok
        FROM v)
), geo AS (
  SELECT p.*, d.route_id, r.origin_lat, r.origin_lon,
         r.dest_lat - r.origin_lat AS dlat, r.dest_lon - r.origin_lon AS dlon
  FROM pos p
  LEFT JOIN devices d ON p.deviceId = d.deviceId
  LEFT JOIN routes r ON d.route_id = r.route_id
), prog AS (
  SELECT *, CASE WHEN dlat * dlat + dlon * dlon > 0
                 THEN ((lat - origin_lat) * dlat + (lon - origin_lon) * dlon) / (dlat * dlat + dlon * dlon) END AS progress
  FROM geo
)
SELECT id, deviceId, "timestamp", route_id, progress,
       sqrt(pow(lat - origin_lat - progress * dlat, 2) + pow(lon - origin_lon - progress * dlon, 2)) AS off_route
FROM prog
