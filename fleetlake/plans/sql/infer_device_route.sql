-- The candidate route with the least mean clamped distance from each vehicle's
-- positions, against the registry's assignment.
WITH v AS (SELECT DISTINCT * FROM vehicle_feed WHERE deviceId IS NOT NULL),
pos AS (
  SELECT deviceId, CAST(json_extract(location, '$[0]') AS DOUBLE) AS lat, CAST(json_extract(location, '$[1]') AS DOUBLE) AS lon
  FROM v
  WHERE CASE WHEN json_valid(location) THEN coalesce(json_type(location) = 'ARRAY' AND json_array_length(location) = 2
                 AND json_type(location, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 AND json_type(location, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) ELSE false END
), cand AS (
  SELECT route_id, origin_lat, origin_lon, dest_lat - origin_lat AS dlat, dest_lon - origin_lon AS dlon
  FROM routes WHERE (dest_lat - origin_lat) ^ 2 + (dest_lon - origin_lon) ^ 2 > 0
), dist AS (
  SELECT p.deviceId, c.route_id, p.lat, p.lon, c.origin_lat, c.origin_lon, c.dlat, c.dlon,
         least(greatest(((p.lat - c.origin_lat) * c.dlat + (p.lon - c.origin_lon) * c.dlon) / (c.dlat * c.dlat + c.dlon * c.dlon), 0), 1) AS t
  FROM pos p CROSS JOIN cand c
), means AS (
  SELECT deviceId, route_id, count(*) AS positions,
         avg(sqrt(pow(lat - origin_lat - t * dlat, 2) + pow(lon - origin_lon - t * dlon, 2))) AS mean_d
  FROM dist GROUP BY deviceId, route_id
), best AS (
  SELECT deviceId, positions, route_id AS best_route, mean_d AS best_mean_distance
  FROM means QUALIFY row_number() OVER (PARTITION BY deviceId ORDER BY mean_d, route_id) = 1
)
SELECT b.deviceId, b.positions, d.route_id AS registered_route, b.best_route, b.best_mean_distance,
       d.route_id = b.best_route AS agrees
FROM best b LEFT JOIN devices d ON b.deviceId = d.deviceId
