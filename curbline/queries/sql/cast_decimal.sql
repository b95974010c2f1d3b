SELECT
    trip_distance,
    fare_amount,
    tip_amount,
    trip_distance::VARCHAR::DECIMAL(10, 4) AS exact_trip_distance,
    fare_amount::VARCHAR::DECIMAL(10, 2) AS exact_fare_amount,
    tip_amount::VARCHAR::DECIMAL(10, 2) AS exact_tip_amount
FROM raw_trips_valid
