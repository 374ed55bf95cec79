-- The ten vehicles with most distinct vehicle events, ties by deviceId.
SELECT CAST(row_number() OVER (ORDER BY events DESC, deviceId) AS INTEGER) AS rank, deviceId, events
FROM (SELECT deviceId, count(DISTINCT id) AS events FROM vehicle_feed
      WHERE deviceId IS NOT NULL AND id IS NOT NULL GROUP BY deviceId)
QUALIFY rank <= 10
