SELECT 'raw_trips' AS source_name, * FROM raw_trips_staged
UNION ALL
SELECT 'yellow_trips', * FROM yellow_trips_staged
UNION ALL
SELECT 'yellow_trips_next', * REPLACE (
    passenger_count::DOUBLE AS passenger_count,
    rate_code_id::DOUBLE AS rate_code_id,
    payment_type::BIGINT AS payment_type
)
FROM yellow_trips_next_staged
