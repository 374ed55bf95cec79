-- Sent keys found on their topic (counted under the lowest partition) and
-- sent keys never found.
WITH sent AS (SELECT DISTINCT topic, key FROM send_log),
found AS (SELECT topic, decode(key) AS key, min("partition") AS p FROM feed_messages
          WHERE key IS NOT NULL GROUP BY topic, decode(key))
SELECT s.topic, f.p AS "partition", CASE WHEN f.p IS NULL THEN 'missing' ELSE 'delivered' END AS status,
       count(*) AS messages
FROM sent s LEFT JOIN found f ON s.topic = f.topic AND s.key = f.key
GROUP BY 1, 2, 3
