SELECT * EXCLUDE (delivery_id, batch_id, received_at), delivery_id, received_at FROM latest_deliveries
