SELECT trip_id, column_name, raw_value
FROM yellow_trips_next_valid UNPIVOT (raw_value FOR column_name IN (
    trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, airport_fee
))
WHERE if(
    column_name = 'trip_distance',
    try_cast(raw_value::VARCHAR AS DECIMAL(10, 4)) IS NULL,
    try_cast(raw_value::VARCHAR AS DECIMAL(10, 2)) IS NULL
)
