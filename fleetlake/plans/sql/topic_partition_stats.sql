-- Messages, keyless messages, offset and send-time ranges per topic and partition.
SELECT topic, "partition", count(*) AS messages, count(*) FILTER (WHERE key IS NULL) AS keyless,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM feed_messages GROUP BY topic, "partition"
