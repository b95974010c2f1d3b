SELECT * EXCLUDE (delivery_id, batch_id, received_at), delivery_id, received_at
FROM (
    SELECT DISTINCT date_trunc('week', received_at)::TIMESTAMP + INTERVAL 7 DAY AS as_of
    FROM trip_feed
)
JOIN trip_feed_staged ON received_at <= as_of
QUALIFY row_number() OVER (
    PARTITION BY as_of, trip_id ORDER BY received_at DESC, delivery_id DESC
) = 1
