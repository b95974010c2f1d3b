SELECT batch_id, vendor_id, declared_rows, received_at AS completed_at
FROM (SELECT DISTINCT batch_id, delivery_id, received_at FROM trip_feed) JOIN feed_batches USING (batch_id)
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY received_at) = declared_rows
