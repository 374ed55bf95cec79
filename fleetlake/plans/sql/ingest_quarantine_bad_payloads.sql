-- Messages of the five feed topics that do not decode cleanly, with the first
-- fault: unparseable, missing_field or bad_type.
WITH feed_schema(topic, field, kind) AS (VALUES
    ('vehicle_data', 'id', 'string'),
    ('vehicle_data', 'deviceId', 'string'),
    ('vehicle_data', 'timestamp', 'timestamp'),
    ('vehicle_data', 'location', 'location'),
    ('vehicle_data', 'speed', 'double'),
    ('vehicle_data', 'direction', 'string'),
    ('vehicle_data', 'make', 'string'),
    ('vehicle_data', 'model', 'string'),
    ('vehicle_data', 'year', 'int'),
    ('vehicle_data', 'fuelType', 'string'),
    ('gps_data', 'id', 'string'),
    ('gps_data', 'deviceId', 'string'),
    ('gps_data', 'timestamp', 'timestamp'),
    ('gps_data', 'speed', 'double'),
    ('gps_data', 'direction', 'string'),
    ('gps_data', 'vehicleType', 'string'),
    ('traffic_data', 'id', 'string'),
    ('traffic_data', 'deviceId', 'string'),
    ('traffic_data', 'cameraId', 'string'),
    ('traffic_data', 'location', 'location'),
    ('traffic_data', 'timestamp', 'timestamp'),
    ('traffic_data', 'snapshot', 'string'),
    ('weather_data', 'id', 'string'),
    ('weather_data', 'deviceId', 'string'),
    ('weather_data', 'location', 'location'),
    ('weather_data', 'timestamp', 'timestamp'),
    ('weather_data', 'temperature', 'double'),
    ('weather_data', 'weatherCondition', 'string'),
    ('weather_data', 'precipitation', 'double'),
    ('weather_data', 'windSpeed', 'double'),
    ('weather_data', 'humidity', 'int'),
    ('weather_data', 'airQualityIndex', 'double'),
    ('emergency_data', 'id', 'string'),
    ('emergency_data', 'deviceId', 'string'),
    ('emergency_data', 'incidentId', 'string'),
    ('emergency_data', 'type', 'string'),
    ('emergency_data', 'timestamp', 'timestamp'),
    ('emergency_data', 'location', 'location'),
    ('emergency_data', 'status', 'string'),
    ('emergency_data', 'description', 'string')
), m AS (
  SELECT topic, "partition", "offset", t,
         CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object
  FROM (SELECT *, try(decode(value)) AS t FROM feed_messages
        WHERE topic IN ('vehicle_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data'))
), fields AS (
  SELECT m.topic, m."partition", m."offset", s.kind,
         CASE WHEN m.is_object THEN json_type(m.t, '$.' || s.field) END AS jt,
         CASE WHEN m.is_object THEN json_extract(m.t, '$.' || s.field) END AS jv
  FROM m JOIN feed_schema s ON m.topic = s.topic
), checked AS (
  SELECT topic, "partition", "offset",
         bool_or(jt IS NULL) AS missing,
         bool_or(jt IS NOT NULL AND jt <> 'NULL' AND NOT CASE kind
             WHEN 'string' THEN jt = 'VARCHAR'
             WHEN 'location' THEN jt IN ('VARCHAR', 'ARRAY')
             WHEN 'double' THEN jt IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
             WHEN 'int' THEN jt IN ('BIGINT', 'UBIGINT', 'HUGEINT')
                             AND TRY_CAST(CAST(jv AS VARCHAR) AS HUGEINT) BETWEEN -2147483648 AND 2147483647
             ELSE jt = 'VARCHAR' AND regexp_full_match(CAST(jv ->> '$' AS VARCHAR),
                  '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?') END) AS bad
  FROM fields GROUP BY topic, "partition", "offset"
), classified AS (
  SELECT m.topic, m."partition", m."offset",
         CASE WHEN NOT m.is_object THEN 'unparseable' WHEN c.missing THEN 'missing_field'
              WHEN c.bad THEN 'bad_type' END AS reason,
         CASE WHEN m.is_object THEN len(list_filter(json_keys(m.t), lambda k: NOT list_contains(tf.known, k))) > 0
              ELSE false END AS unknown_field
  FROM m JOIN checked c ON m.topic = c.topic AND m."partition" = c."partition" AND m."offset" = c."offset"
  JOIN (SELECT topic, list(field) AS known FROM feed_schema GROUP BY topic) tf ON tf.topic = m.topic
)
SELECT topic, "partition", "offset", reason FROM classified WHERE reason IS NOT NULL
