-- Per feed topic: messages landed, distinct decoded ids and rows that decode
-- to NULL in every column.
WITH vehicle_m AS (
  SELECT "partition", "offset", t,
         CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object
  FROM (SELECT *, try(decode(value)) AS t FROM feed_messages WHERE topic = 'vehicle_data')
),
gps_m AS (
  SELECT "partition", "offset", t,
         CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object
  FROM (SELECT *, try(decode(value)) AS t FROM feed_messages WHERE topic = 'gps_data')
),
traffic_m AS (
  SELECT "partition", "offset", t,
         CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object
  FROM (SELECT *, try(decode(value)) AS t FROM feed_messages WHERE topic = 'traffic_data')
),
weather_m AS (
  SELECT "partition", "offset", t,
         CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object
  FROM (SELECT *, try(decode(value)) AS t FROM feed_messages WHERE topic = 'weather_data')
),
emergency_m AS (
  SELECT "partition", "offset", t,
         CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object
  FROM (SELECT *, try(decode(value)) AS t FROM feed_messages WHERE topic = 'emergency_data')
),
vehicle_d AS (
  SELECT
       CASE WHEN is_object THEN CASE json_type(t, '$.id') WHEN 'VARCHAR' THEN json_extract_string(t, '$.id')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.id') AS VARCHAR) END END AS "id",
       CASE WHEN is_object THEN CASE json_type(t, '$.deviceId') WHEN 'VARCHAR' THEN json_extract_string(t, '$.deviceId')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.deviceId') AS VARCHAR) END END AS "deviceId",
       CASE WHEN is_object THEN CASE json_type(t, '$.timestamp')
              WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(t, '$.timestamp'), '(Z|[+-]\d{2}:?\d{2})$')
                                       THEN TRY_CAST(json_extract_string(t, '$.timestamp') AS TIMESTAMPTZ)
                                       ELSE TRY_CAST(json_extract_string(t, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END
              WHEN 'BIGINT' THEN to_timestamp(CAST(json_extract(t, '$.timestamp') AS BIGINT))
              WHEN 'UBIGINT' THEN to_timestamp(CAST(json_extract(t, '$.timestamp') AS BIGINT)) END END AS "timestamp",
       CASE WHEN is_object THEN CASE json_type(t, '$.location') WHEN 'VARCHAR' THEN json_extract_string(t, '$.location')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.location') AS VARCHAR) END END AS "location",
       CASE WHEN is_object THEN CASE WHEN json_type(t, '$.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(t, '$.speed') AS DOUBLE) END END AS "speed",
       CASE WHEN is_object THEN CASE json_type(t, '$.direction') WHEN 'VARCHAR' THEN json_extract_string(t, '$.direction')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.direction') AS VARCHAR) END END AS "direction",
       CASE WHEN is_object THEN CASE json_type(t, '$.make') WHEN 'VARCHAR' THEN json_extract_string(t, '$.make')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.make') AS VARCHAR) END END AS "make",
       CASE WHEN is_object THEN CASE json_type(t, '$.model') WHEN 'VARCHAR' THEN json_extract_string(t, '$.model')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.model') AS VARCHAR) END END AS "model",
       CASE WHEN is_object THEN CASE WHEN json_type(t, '$.year') IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(CAST(json_extract(t, '$.year') AS VARCHAR) AS INTEGER) END END AS "year",
       CASE WHEN is_object THEN CASE json_type(t, '$.fuelType') WHEN 'VARCHAR' THEN json_extract_string(t, '$.fuelType')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.fuelType') AS VARCHAR) END END AS "fuelType"
  FROM vehicle_m
),
gps_d AS (
  SELECT
       CASE WHEN is_object THEN CASE json_type(t, '$.id') WHEN 'VARCHAR' THEN json_extract_string(t, '$.id')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.id') AS VARCHAR) END END AS "id",
       CASE WHEN is_object THEN CASE json_type(t, '$.deviceId') WHEN 'VARCHAR' THEN json_extract_string(t, '$.deviceId')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.deviceId') AS VARCHAR) END END AS "deviceId",
       CASE WHEN is_object THEN CASE json_type(t, '$.timestamp')
              WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(t, '$.timestamp'), '(Z|[+-]\d{2}:?\d{2})$')
                                       THEN TRY_CAST(json_extract_string(t, '$.timestamp') AS TIMESTAMPTZ)
                                       ELSE TRY_CAST(json_extract_string(t, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END
              WHEN 'BIGINT' THEN to_timestamp(CAST(json_extract(t, '$.timestamp') AS BIGINT))
              WHEN 'UBIGINT' THEN to_timestamp(CAST(json_extract(t, '$.timestamp') AS BIGINT)) END END AS "timestamp",
       CASE WHEN is_object THEN CASE WHEN json_type(t, '$.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(t, '$.speed') AS DOUBLE) END END AS "speed",
       CASE WHEN is_object THEN CASE json_type(t, '$.direction') WHEN 'VARCHAR' THEN json_extract_string(t, '$.direction')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.direction') AS VARCHAR) END END AS "direction",
       CASE WHEN is_object THEN CASE json_type(t, '$.vehicleType') WHEN 'VARCHAR' THEN json_extract_string(t, '$.vehicleType')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.vehicleType') AS VARCHAR) END END AS "vehicleType"
  FROM gps_m
),
traffic_d AS (
  SELECT
       CASE WHEN is_object THEN CASE json_type(t, '$.id') WHEN 'VARCHAR' THEN json_extract_string(t, '$.id')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.id') AS VARCHAR) END END AS "id",
       CASE WHEN is_object THEN CASE json_type(t, '$.deviceId') WHEN 'VARCHAR' THEN json_extract_string(t, '$.deviceId')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.deviceId') AS VARCHAR) END END AS "deviceId",
       CASE WHEN is_object THEN CASE json_type(t, '$.cameraId') WHEN 'VARCHAR' THEN json_extract_string(t, '$.cameraId')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.cameraId') AS VARCHAR) END END AS "cameraId",
       CASE WHEN is_object THEN CASE json_type(t, '$.location') WHEN 'VARCHAR' THEN json_extract_string(t, '$.location')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.location') AS VARCHAR) END END AS "location",
       CASE WHEN is_object THEN CASE json_type(t, '$.timestamp')
              WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(t, '$.timestamp'), '(Z|[+-]\d{2}:?\d{2})$')
                                       THEN TRY_CAST(json_extract_string(t, '$.timestamp') AS TIMESTAMPTZ)
                                       ELSE TRY_CAST(json_extract_string(t, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END
              WHEN 'BIGINT' THEN to_timestamp(CAST(json_extract(t, '$.timestamp') AS BIGINT))
              WHEN 'UBIGINT' THEN to_timestamp(CAST(json_extract(t, '$.timestamp') AS BIGINT)) END END AS "timestamp",
       CASE WHEN is_object THEN CASE json_type(t, '$.snapshot') WHEN 'VARCHAR' THEN json_extract_string(t, '$.snapshot')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.snapshot') AS VARCHAR) END END AS "snapshot"
  FROM traffic_m
),
weather_d AS (
  SELECT
       CASE WHEN is_object THEN CASE json_type(t, '$.id') WHEN 'VARCHAR' THEN json_extract_string(t, '$.id')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.id') AS VARCHAR) END END AS "id",
       CASE WHEN is_object THEN CASE json_type(t, '$.deviceId') WHEN 'VARCHAR' THEN json_extract_string(t, '$.deviceId')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.deviceId') AS VARCHAR) END END AS "deviceId",
       CASE WHEN is_object THEN CASE json_type(t, '$.location') WHEN 'VARCHAR' THEN json_extract_string(t, '$.location')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.location') AS VARCHAR) END END AS "location",
       CASE WHEN is_object THEN CASE json_type(t, '$.timestamp')
              WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(t, '$.timestamp'), '(Z|[+-]\d{2}:?\d{2})$')
                                       THEN TRY_CAST(json_extract_string(t, '$.timestamp') AS TIMESTAMPTZ)
                                       ELSE TRY_CAST(json_extract_string(t, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END
              WHEN 'BIGINT' THEN to_timestamp(CAST(json_extract(t, '$.timestamp') AS BIGINT))
              WHEN 'UBIGINT' THEN to_timestamp(CAST(json_extract(t, '$.timestamp') AS BIGINT)) END END AS "timestamp",
       CASE WHEN is_object THEN CASE WHEN json_type(t, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(t, '$.temperature') AS DOUBLE) END END AS "temperature",
       CASE WHEN is_object THEN CASE json_type(t, '$.weatherCondition') WHEN 'VARCHAR' THEN json_extract_string(t, '$.weatherCondition')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.weatherCondition') AS VARCHAR) END END AS "weatherCondition",
       CASE WHEN is_object THEN CASE WHEN json_type(t, '$.precipitation') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(t, '$.precipitation') AS DOUBLE) END END AS "precipitation",
       CASE WHEN is_object THEN CASE WHEN json_type(t, '$.windSpeed') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(t, '$.windSpeed') AS DOUBLE) END END AS "windSpeed",
       CASE WHEN is_object THEN CASE WHEN json_type(t, '$.humidity') IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(CAST(json_extract(t, '$.humidity') AS VARCHAR) AS INTEGER) END END AS "humidity",
       CASE WHEN is_object THEN CASE WHEN json_type(t, '$.airQualityIndex') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(t, '$.airQualityIndex') AS DOUBLE) END END AS "airQualityIndex"
  FROM weather_m
),
emergency_d AS (
  SELECT
       CASE WHEN is_object THEN CASE json_type(t, '$.id') WHEN 'VARCHAR' THEN json_extract_string(t, '$.id')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.id') AS VARCHAR) END END AS "id",
       CASE WHEN is_object THEN CASE json_type(t, '$.deviceId') WHEN 'VARCHAR' THEN json_extract_string(t, '$.deviceId')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.deviceId') AS VARCHAR) END END AS "deviceId",
       CASE WHEN is_object THEN CASE json_type(t, '$.incidentId') WHEN 'VARCHAR' THEN json_extract_string(t, '$.incidentId')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.incidentId') AS VARCHAR) END END AS "incidentId",
       CASE WHEN is_object THEN CASE json_type(t, '$.type') WHEN 'VARCHAR' THEN json_extract_string(t, '$.type')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.type') AS VARCHAR) END END AS "type",
       CASE WHEN is_object THEN CASE json_type(t, '$.timestamp')
              WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(t, '$.timestamp'), '(Z|[+-]\d{2}:?\d{2})$')
                                       THEN TRY_CAST(json_extract_string(t, '$.timestamp') AS TIMESTAMPTZ)
                                       ELSE TRY_CAST(json_extract_string(t, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END
              WHEN 'BIGINT' THEN to_timestamp(CAST(json_extract(t, '$.timestamp') AS BIGINT))
              WHEN 'UBIGINT' THEN to_timestamp(CAST(json_extract(t, '$.timestamp') AS BIGINT)) END END AS "timestamp",
       CASE WHEN is_object THEN CASE json_type(t, '$.location') WHEN 'VARCHAR' THEN json_extract_string(t, '$.location')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.location') AS VARCHAR) END END AS "location",
       CASE WHEN is_object THEN CASE json_type(t, '$.status') WHEN 'VARCHAR' THEN json_extract_string(t, '$.status')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.status') AS VARCHAR) END END AS "status",
       CASE WHEN is_object THEN CASE json_type(t, '$.description') WHEN 'VARCHAR' THEN json_extract_string(t, '$.description')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.description') AS VARCHAR) END END AS "description"
  FROM emergency_m
)
SELECT 'vehicle_data' AS feed, count(*) AS "rows", count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE "id" IS NULL AND "deviceId" IS NULL AND "timestamp" IS NULL AND "location" IS NULL AND "speed" IS NULL AND "direction" IS NULL AND "make" IS NULL AND "model" IS NULL AND "year" IS NULL AND "fuelType" IS NULL) AS null_rows
FROM vehicle_d
UNION ALL
SELECT 'gps_data' AS feed, count(*) AS "rows", count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE "id" IS NULL AND "deviceId" IS NULL AND "timestamp" IS NULL AND "speed" IS NULL AND "direction" IS NULL AND "vehicleType" IS NULL) AS null_rows
FROM gps_d
UNION ALL
SELECT 'traffic_data' AS feed, count(*) AS "rows", count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE "id" IS NULL AND "deviceId" IS NULL AND "cameraId" IS NULL AND "location" IS NULL AND "timestamp" IS NULL AND "snapshot" IS NULL) AS null_rows
FROM traffic_d
UNION ALL
SELECT 'weather_data' AS feed, count(*) AS "rows", count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE "id" IS NULL AND "deviceId" IS NULL AND "location" IS NULL AND "timestamp" IS NULL AND "temperature" IS NULL AND "weatherCondition" IS NULL AND "precipitation" IS NULL AND "windSpeed" IS NULL AND "humidity" IS NULL AND "airQualityIndex" IS NULL) AS null_rows
FROM weather_d
UNION ALL
SELECT 'emergency_data' AS feed, count(*) AS "rows", count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE "id" IS NULL AND "deviceId" IS NULL AND "incidentId" IS NULL AND "type" IS NULL AND "timestamp" IS NULL AND "location" IS NULL AND "status" IS NULL AND "description" IS NULL) AS null_rows
FROM emergency_d
