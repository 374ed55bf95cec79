-- Rows per UTC event date of the weather table, as held by both targets.
WITH d AS (
  SELECT CAST(make_timestamptz(CAST(floor(epoch_us("timestamp") / 86400000000) AS BIGINT) * 86400000000) AT TIME ZONE 'UTC' AS DATE) AS event_date
  FROM weather_feed
)
SELECT target, event_date, count(*) AS "rows"
FROM d CROSS JOIN (VALUES ('primary'), ('backup')) AS t(target)
GROUP BY target, event_date
