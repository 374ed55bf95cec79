-- Per vehicle: first and last timestamp, events, furthest progress, first
-- arrival and the events before it.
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
), geo AS (
  SELECT p.*, r.origin_lat, r.origin_lon, r.dest_lat, r.dest_lon,
         r.dest_lat - r.origin_lat AS dlat, r.dest_lon - r.origin_lon AS dlon
  FROM pos p LEFT JOIN devices d ON p.deviceId = d.deviceId LEFT JOIN routes r ON d.route_id = r.route_id
), marked AS (
  SELECT *,
         CASE WHEN dlat * dlat + dlon * dlon > 0
              THEN ((lat - origin_lat) * dlat + (lon - origin_lon) * dlon) / (dlat * dlat + dlon * dlon) END AS progress,
         coalesce((lat - dest_lat) * sign(dest_lat - origin_lat) >= 0
                  AND (lon - dest_lon) * sign(dest_lon - origin_lon) >= 0, false) AS arrived
  FROM geo
), firsts AS (
  SELECT deviceId, min({'t': "timestamp", 'i': id}) FILTER (WHERE arrived) AS fa FROM marked GROUP BY deviceId
)
SELECT m.deviceId, min(m."timestamp") AS first_ts, max(m."timestamp") AS last_ts, count(*) AS events,
       max(m.progress) AS max_progress, any_value(f.fa.t) AS arrived_at,
       count(*) FILTER (WHERE f.fa IS NULL OR {'t': m."timestamp", 'i': m.id} < f.fa) AS events_before_arrival
FROM marked m JOIN firsts f ON m.deviceId = f.deviceId
GROUP BY m.deviceId
