-- Per deviceId of the decoded vehicle messages: messages and mean speed.
WITH m AS (
  SELECT t, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object
  FROM (SELECT *, try(decode(value)) AS t FROM feed_messages WHERE topic = 'vehicle_data')
), ev AS (
  SELECT
    CASE WHEN is_object THEN CASE json_type(t, '$.deviceId') WHEN 'VARCHAR' THEN json_extract_string(t, '$.deviceId')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.deviceId') AS VARCHAR) END END AS deviceId,
    CASE WHEN is_object AND json_type(t, '$.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract(t, '$.speed') AS DOUBLE) END AS speed
  FROM m
)
SELECT deviceId, count(*) AS events, avg(speed) AS avg_speed FROM ev WHERE deviceId IS NOT NULL GROUP BY deviceId
