-- Every weather_data message decoded to the weather feed's typed columns.
WITH m AS (
  SELECT "partition", "offset", t,
         CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object
  FROM (SELECT *, try(decode(value)) AS t FROM feed_messages WHERE topic = 'weather_data')
)
SELECT "partition", "offset",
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
FROM m
