SELECT *, NULL::BIGINT AS delivery_id FROM yellow_trips_staged
WHERE trip_id NOT IN (SELECT trip_id FROM latest_deliveries)
UNION ALL BY NAME
SELECT * EXCLUDE (batch_id, received_at) FROM latest_deliveries
