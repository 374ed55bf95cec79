-- Camera snapshots within 5 minutes and 0.01 degrees of an incident's first report.
WITH placed AS (
  SELECT 'incident' AS feed, incidentId, id, deviceId, NULL AS cameraId, "timestamp", location FROM emergency_feed
  WHERE incidentId IS NOT NULL AND lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) <> 'none'
  UNION ALL
  SELECT 'sighting', NULL, id, deviceId, cameraId, "timestamp", location
  FROM (SELECT DISTINCT * FROM traffic_feed) WHERE id IS NOT NULL AND snapshot <> ''
), positions AS (
  SELECT *, CAST(json_extract(location, '$[0]') AS DOUBLE) AS lat, CAST(json_extract(location, '$[1]') AS DOUBLE) AS lon
  FROM placed
  WHERE "timestamp" IS NOT NULL
    AND CASE WHEN json_valid(location) THEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2
             AND json_type(location, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
             AND json_type(location, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') ELSE false END
), first AS (
  SELECT * FROM positions WHERE feed = 'incident'
  QUALIFY row_number() OVER (PARTITION BY incidentId ORDER BY "timestamp", id NULLS FIRST) = 1
)
SELECT i.incidentId, s.id AS sighting_id, s.cameraId, s.deviceId, i."timestamp" AS reported_at, s."timestamp" AS sighted_at,
       sqrt((s.lat - i.lat) * (s.lat - i.lat) + (s.lon - i.lon) * (s.lon - i.lon)) AS distance_deg
FROM first i JOIN positions s
  ON s.feed = 'sighting' AND s."timestamp" BETWEEN i."timestamp" - INTERVAL 5 MINUTE AND i."timestamp" + INTERVAL 5 MINUTE
WHERE distance_deg <= 0.01
