-- Keys held by more than one message of a topic.
SELECT topic, decode(key) AS key, count(*) AS copies, count(DISTINCT "partition") AS partitions,
       count(DISTINCT value) = 1 AS same_value, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM feed_messages WHERE key IS NOT NULL
GROUP BY topic, decode(key) HAVING count(*) > 1
