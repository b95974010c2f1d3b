WITH deliveries AS (
    SELECT DISTINCT *, (
        passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, payment_type,
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
        congestion_surcharge, airport_fee
    ) AS details
    FROM trip_feed_staged
),
openings AS (
    FROM deliveries
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY trip_id ORDER BY received_at, delivery_id)
)
SELECT
    trip_id,
    (row_number() OVER trip)::INTEGER AS version_no,
    delivery_id,
    passenger_count,
    trip_distance,
    payment_type,
    received_at AS valid_from,
    lead(received_at) OVER trip AS valid_to
FROM openings
WINDOW trip AS (PARTITION BY trip_id ORDER BY received_at, delivery_id)
