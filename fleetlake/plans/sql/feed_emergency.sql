-- Every emergency_data message decoded to the emergency feed's typed columns.
WITH m AS (
  SELECT "partition", "offset", t,
         CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object
  FROM (SELECT *, try(decode(value)) AS t FROM feed_messages WHERE topic = 'emergency_data')
)
SELECT "partition", "offset",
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
FROM m
