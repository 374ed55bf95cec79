-- Per feed: lake rows, backlog events whose id the lake lacks, other
-- candidates, and rows after the merge.
WITH m AS (
  SELECT topic, t, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object
  FROM (SELECT *, try(decode(value)) AS t FROM feed_messages
        WHERE topic IN ('vehicle_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data'))
), c AS (
  SELECT CASE topic WHEN 'vehicle_data' THEN 'vehicle' WHEN 'gps_data' THEN 'gps' WHEN 'traffic_data' THEN 'traffic'
              WHEN 'weather_data' THEN 'weather' ELSE 'emergency' END AS feed,
         CASE WHEN is_object THEN CASE json_type(t, '$.id') WHEN 'VARCHAR' THEN json_extract_string(t, '$.id')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.id') AS VARCHAR) END END AS id
  FROM m
), lake AS (
  SELECT 'vehicle' AS feed, id FROM vehicle_feed UNION ALL SELECT 'gps', id FROM gps_feed
  UNION ALL SELECT 'traffic', id FROM traffic_feed UNION ALL SELECT 'weather', id FROM weather_feed
  UNION ALL SELECT 'emergency', id FROM emergency_feed
), counts AS (
  SELECT f.feed,
         (SELECT count(*) FROM lake l WHERE l.feed = f.feed) AS lake_rows,
         (SELECT count(*) FROM c WHERE c.feed = f.feed) AS candidates,
         (SELECT count(DISTINCT c.id) FROM c WHERE c.feed = f.feed AND c.id IS NOT NULL
            AND c.id NOT IN (SELECT id FROM lake l WHERE l.feed = f.feed AND l.id IS NOT NULL)) AS inserted
  FROM (VALUES ('vehicle'), ('gps'), ('traffic'), ('weather'), ('emergency')) AS f(feed)
)
SELECT feed, lake_rows, inserted, candidates - inserted AS skipped, lake_rows + inserted AS rows_after FROM counts
