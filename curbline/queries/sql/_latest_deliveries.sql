latest_deliveries AS (
    SELECT * FROM trip_feed_staged
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, delivery_id DESC) = 1
)
