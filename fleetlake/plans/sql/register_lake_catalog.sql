-- The columns of the five lake tables, as their registered schemas list them.
SELECT table_name, CAST(ordinal_position AS INTEGER) AS ordinal, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
            WHEN 'BIGINT' THEN 'bigint' ELSE 'timestamp' END AS data_type
FROM information_schema.columns
WHERE table_name IN ('vehicle_feed', 'gps_feed', 'traffic_feed', 'weather_feed', 'emergency_feed')
