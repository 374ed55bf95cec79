-- One row per distinct non-NULL id of the GPS lake table.
SELECT DISTINCT * FROM gps_feed WHERE id IS NOT NULL
