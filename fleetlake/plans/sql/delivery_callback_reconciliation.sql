-- Producer callbacks against what reached each topic.
WITH k AS (
  SELECT topic, key, count(*) AS sends, count(*) FILTER (WHERE result = 'delivered') AS delivered_reports,
         count(result) AS reports
  FROM send_log GROUP BY topic, key
), found AS (SELECT DISTINCT topic, decode(key) AS key FROM feed_messages WHERE key IS NOT NULL),
j AS (SELECT k.*, f.key IS NOT NULL AS is_found FROM k LEFT JOIN found f ON k.topic = f.topic AND k.key = f.key)
SELECT topic, count(*) AS keys_sent, count(*) FILTER (WHERE is_found) AS found,
       count(*) FILTER (WHERE NOT is_found) AS missing, count(*) FILTER (WHERE sends > 1) AS retried,
       count(*) FILTER (WHERE is_found AND delivered_reports = 0) AS failed_but_found,
       count(*) FILTER (WHERE NOT is_found AND delivered_reports > 0) AS reported_but_missing,
       count(*) FILTER (WHERE reports = 0) AS unreported
FROM j GROUP BY topic
