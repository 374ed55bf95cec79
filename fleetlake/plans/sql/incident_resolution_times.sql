-- Time from an incident's first Active report to its first Resolved report.
WITH e AS (SELECT DISTINCT * FROM emergency_feed
           WHERE incidentId IS NOT NULL AND "timestamp" IS NOT NULL AND type IS DISTINCT FROM 'None'),
g AS (
  SELECT incidentId, first(deviceId ORDER BY "timestamp", id NULLS FIRST) AS deviceId,
         first(type ORDER BY "timestamp", id NULLS FIRST) AS type,
         min("timestamp") FILTER (WHERE status = 'Active') AS first_active,
         min("timestamp") FILTER (WHERE status = 'Resolved') AS first_resolved,
         count(*) AS reports
  FROM e GROUP BY incidentId
)
SELECT incidentId, deviceId, type, first_active, first_resolved,
       (epoch_us(first_resolved) - epoch_us(first_active)) / 1e6 AS resolution_seconds, reports
FROM g
