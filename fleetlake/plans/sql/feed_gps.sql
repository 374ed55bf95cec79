-- Every gps_data message decoded to the gps feed's typed columns.
WITH m AS (
  SELECT "partition", "offset", t,
         CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object
  FROM (SELECT *, try(decode(value)) AS t FROM feed_messages WHERE topic = 'gps_data')
)
SELECT "partition", "offset",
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
FROM m
