-- Each vehicle's distinct events strictly before its first arrived row.
WITH v AS (SELECT DISTINCT * FROM vehicle_feed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
pos AS (
  SELECT id, deviceId, "timestamp",
         CASE WHEN ok THEN CAST(json_extract(location, '$[0]') AS DOUBLE) END AS lat,
         CASE WHEN ok THEN CAST(json_extract(location, '$[1]') AS DOUBLE) END AS lon
  FROM (SELECT *, CASE WHEN json_valid(location) THEN coalesce(json_type(location) = 'ARRAY'
                  AND json_array_length(location) = 2
                  AND json_type(location, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                  AND json_type(location, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) ELSE false END AS ok
        FROM v)
), marked AS (
  SELECT p.*, coalesce((lat - r.dest_lat) * sign(r.dest_lat - r.origin_lat) >= 0
                       AND (lon - r.dest_lon) * sign(r.dest_lon - r.origin_lon) >= 0, false) AS arrived
  FROM pos p LEFT JOIN devices d ON p.deviceId = d.deviceId LEFT JOIN routes r ON d.route_id = r.route_id
), flagged AS (
  SELECT *, bool_or(arrived) OVER (PARTITION BY deviceId ORDER BY "timestamp", id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS reached
  FROM marked
)
SELECT id, deviceId, "timestamp" FROM flagged WHERE NOT reached
