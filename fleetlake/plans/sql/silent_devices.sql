-- Registered devices absent from every lake table, with their backlog messages.
WITH seen AS (
  SELECT deviceId FROM vehicle_feed UNION SELECT deviceId FROM gps_feed UNION SELECT deviceId FROM traffic_feed
  UNION SELECT deviceId FROM weather_feed UNION SELECT deviceId FROM emergency_feed
), m AS (
  SELECT t, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object
  FROM (SELECT *, try(decode(value)) AS t FROM feed_messages
        WHERE topic IN ('vehicle_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data'))
), backlog AS (
  SELECT dev AS deviceId, count(*) AS n FROM (
    SELECT CASE WHEN is_object THEN CASE json_type(t, '$.deviceId') WHEN 'VARCHAR' THEN json_extract_string(t, '$.deviceId')
                WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.deviceId') AS VARCHAR) END END AS dev
    FROM m) WHERE dev IS NOT NULL GROUP BY dev
)
SELECT d.deviceId, d.route_id, d.registered_at, b.n IS NOT NULL AS in_backlog, coalesce(b.n, 0) AS backlog_messages
FROM devices d LEFT JOIN backlog b ON b.deviceId = d.deviceId
WHERE d.deviceId NOT IN (SELECT deviceId FROM seen WHERE deviceId IS NOT NULL)
