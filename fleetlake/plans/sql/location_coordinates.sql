-- Latitude and longitude of every traffic row, when location is a JSON array
-- of exactly two numbers.
SELECT id, location,
       CASE WHEN ok THEN CAST(json_extract(location, '$[0]') AS DOUBLE) END AS latitude,
       CASE WHEN ok THEN CAST(json_extract(location, '$[1]') AS DOUBLE) END AS longitude
FROM (SELECT *, CASE WHEN json_valid(location) THEN coalesce(json_type(location) = 'ARRAY'
                AND json_array_length(location) = 2
                AND json_type(location, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                AND json_type(location, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) ELSE false END AS ok
      FROM traffic_feed)
