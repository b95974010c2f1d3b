SELECT * FROM yellow_trips_clean WHERE trip_id NOT IN (SELECT trip_id FROM latest_deliveries)
UNION ALL
SELECT DISTINCT * EXCLUDE (delivery_id, batch_id, received_at) FROM trip_feed_clean
WHERE delivery_id IN (SELECT delivery_id FROM latest_deliveries)
