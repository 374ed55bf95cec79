-- Incidents and reports per UTC day and incident type.
WITH e AS (SELECT DISTINCT * FROM emergency_feed
           WHERE "timestamp" IS NOT NULL AND type IS NOT NULL AND type <> 'None')
SELECT CAST(make_timestamptz(CAST(floor(epoch_us("timestamp") / 86400000000) AS BIGINT) * 86400000000) AT TIME ZONE 'UTC' AS DATE) AS event_date,
       type, count(DISTINCT incidentId) AS incidents, count(*) AS reports,
       count(*) FILTER (WHERE status = 'Active') AS active_reports, count(DISTINCT deviceId) AS devices
FROM e GROUP BY 1, 2
