-- The third of every three or more readings in a row that are off the vehicle's assigned route.
WITH m AS (
  SELECT "timestamp" AS sent_at, "partition", "offset", t
  FROM (SELECT *, try(decode(value)) AS t FROM feed_messages WHERE topic = 'vehicle_data')
  WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END
), fields AS (
  SELECT sent_at, "partition", "offset", json_extract_string(t, '$.deviceId') AS deviceId,
         json_extract_string(t, '$.timestamp') AS ts, json_type(t, '$.timestamp') AS ts_type, json_extract(t, '$.location') AS location
  FROM m
), positions AS (
  SELECT sent_at, "partition", "offset", deviceId,
         CASE WHEN ts_type = 'VARCHAR' AND regexp_matches(ts, '(Z|[+-]\d{2}:?\d{2})$') THEN TRY_CAST(ts AS TIMESTAMPTZ)
              WHEN ts_type = 'VARCHAR' THEN TRY_CAST(ts AS TIMESTAMP) AT TIME ZONE 'UTC'
              WHEN ts_type IN ('BIGINT', 'UBIGINT') THEN to_timestamp(CAST(ts AS BIGINT)) END AS "timestamp",
         CAST(json_extract(location, '$[0]') AS DOUBLE) AS lat, CAST(json_extract(location, '$[1]') AS DOUBLE) AS lon
  FROM fields
  WHERE json_type(location) = 'ARRAY' AND json_array_length(location) = 2
    AND json_type(location, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), routed AS (
  SELECT p.*, r.*, r.dest_lat - r.origin_lat AS dlat, r.dest_lon - r.origin_lon AS dlon
  FROM positions p JOIN devices d ON p.deviceId = d.deviceId JOIN routes r ON d.route_id = r.route_id
  WHERE p."timestamp" IS NOT NULL AND (r.dest_lat <> r.origin_lat OR r.dest_lon <> r.origin_lon)
), along AS (
  SELECT *, ((lat - origin_lat) * dlat + (lon - origin_lon) * dlon) / (dlat * dlat + dlon * dlon) AS progress FROM routed
), readings AS (
  SELECT *, sqrt(power(lat - origin_lat - progress * dlat, 2) + power(lon - origin_lon - progress * dlon, 2)) AS off_route,
         max("timestamp") OVER (PARTITION BY deviceId ORDER BY sent_at, "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM along
), runs AS (
  SELECT deviceId, route_id, "timestamp", off_route, off_route > 0.001 AS off,
         lag(off_route > 0.001, 1, false) OVER w AS off1, lag(off_route > 0.001, 2, false) OVER w AS off2,
         lag(off_route > 0.001, 3, false) OVER w AS off3, lag("timestamp", 2) OVER w AS started_at,
         greatest(off_route, lag(off_route, 1) OVER w, lag(off_route, 2) OVER w) AS max_off_route
  FROM readings WHERE high IS NULL OR "timestamp" > high
  WINDOW w AS (PARTITION BY deviceId ORDER BY "timestamp")
)
SELECT deviceId, route_id, started_at, "timestamp" AS alerted_at, max_off_route
FROM runs WHERE off AND off1 AND off2 AND NOT off3
