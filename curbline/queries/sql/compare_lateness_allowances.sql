WITH first_deliveries AS (
    SELECT
        any_value(vendor_id) AS vendor_id,
        date_trunc('hour', make_timestamp(any_value(pickup_datetime) // 1000)) AS hour_start,
        min(received_at) AS received_at
    FROM trip_feed_staged WHERE pickup_datetime IS NOT NULL GROUP BY trip_id
)
SELECT
    vendor_id,
    count(*) AS trips,
    allowance_hours,
    count(*) FILTER (received_at <= hour_start + to_hours(allowance_hours + 1)) AS on_time,
    on_time / trips AS on_time_share
FROM (SELECT *, unnest([0, 1, 6, 24, 72, 168, 720]) AS allowance_hours FROM first_deliveries)
GROUP BY vendor_id, allowance_hours
