SELECT * REPLACE (
    passenger_count::DOUBLE AS passenger_count,
    rate_code_id::DOUBLE AS rate_code_id,
    payment_type::BIGINT AS payment_type
)
FROM yellow_trips_next_staged
WHERE trip_id NOT IN (SELECT trip_id FROM yellow_trips_staged)
