-- The value of every message as UTF-8 text.
SELECT decode(value) AS value FROM feed_messages
