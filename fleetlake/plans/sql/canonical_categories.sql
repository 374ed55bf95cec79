-- Raw spellings of the categorical columns with their canonical value.
WITH raw AS (
  SELECT 'weatherCondition' AS column_name, weatherCondition AS raw_value FROM weather_feed
  UNION ALL SELECT 'type', type FROM emergency_feed
  UNION ALL SELECT 'status', status FROM emergency_feed
), allowed AS (
  SELECT * FROM (VALUES ('weatherCondition', 'Sunny'), ('weatherCondition', 'Cloudy'), ('weatherCondition', 'Rain'),
                        ('weatherCondition', 'Snow'), ('type', 'Accident'), ('type', 'Fire'), ('type', 'Medical'),
                        ('type', 'Police'), ('type', 'None'), ('status', 'Active'), ('status', 'Resolved')) t(c, v)
), counts AS (SELECT column_name, raw_value, count(*) AS "rows" FROM raw GROUP BY ALL)
SELECT k.column_name, k.raw_value, a.v AS canonical, k."rows"
FROM counts k LEFT JOIN allowed a ON a.c = k.column_name AND lower(a.v) = lower(trim(k.raw_value))
