-- Every message of the vehicle topic, with all envelope columns.
SELECT * FROM feed_messages WHERE topic = 'vehicle_data'
