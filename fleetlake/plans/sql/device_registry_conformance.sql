-- Vehicle events of unregistered devices, or disagreeing with the registry.
WITH v AS (SELECT DISTINCT * FROM vehicle_feed WHERE deviceId IS NOT NULL),
j AS (
  SELECT v.id, v.deviceId, d.deviceId AS reg,
         list_filter([CASE WHEN v.make IS DISTINCT FROM d.make THEN 'make' END,
                      CASE WHEN v.model IS DISTINCT FROM d.model THEN 'model' END,
                      CASE WHEN v.year IS DISTINCT FROM d.year THEN 'year' END,
                      CASE WHEN v.fuelType IS DISTINCT FROM d.fuelType THEN 'fuelType' END], lambda x: x IS NOT NULL) AS diff
  FROM v LEFT JOIN devices d ON v.deviceId = d.deviceId
)
SELECT id, deviceId, CASE WHEN reg IS NULL THEN 'unregistered' ELSE 'mismatch' END AS issue,
       CASE WHEN reg IS NULL THEN []::VARCHAR[] ELSE diff END AS fields
FROM j WHERE reg IS NULL OR len(diff) > 0
