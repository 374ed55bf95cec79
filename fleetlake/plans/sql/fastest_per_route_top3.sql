-- The three fastest distinct vehicle events of each assigned route.
WITH v AS (SELECT DISTINCT * FROM vehicle_feed WHERE id IS NOT NULL AND speed IS NOT NULL)
SELECT d.route_id, CAST(row_number() OVER (PARTITION BY d.route_id ORDER BY v.speed DESC, v.id) AS INTEGER) AS rank,
       v.id, v.deviceId, v."timestamp", v.speed
FROM v JOIN devices d ON v.deviceId = d.deviceId
WHERE d.route_id IS NOT NULL
QUALIFY rank <= 3
