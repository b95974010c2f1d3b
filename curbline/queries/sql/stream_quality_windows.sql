SELECT
    vendor_id,
    date_trunc('hour', received_at) AS hour_start,
    count(DISTINCT delivery_id) AS deliveries,
    count(DISTINCT delivery_id) FILTER (reason_flag <> 'Valid') AS n_rejected,
    n_rejected / deliveries AS reject_rate,
    count(DISTINCT delivery_id)
        FILTER (received_at > make_timestamp(dropoff_datetime // 1000) + INTERVAL 24 HOUR) AS n_late
FROM trip_feed_staged GROUP BY vendor_id, hour_start
