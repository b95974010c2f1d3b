SELECT DISTINCT delivery_id, batch_id, received_at, trip_id, reason_flag FROM trip_feed_staged
