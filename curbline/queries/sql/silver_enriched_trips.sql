SELECT
    trip_id,
    pickup_datetime,
    origin.borough AS pu_borough,
    origin.zone_name AS pu_zone,
    destination.borough AS do_borough,
    destination.zone_name AS do_zone,
    code_label AS payment_label,
    trip_distance,
    total_amount,
    floor((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1000000)::BIGINT AS duration_seconds,
    if(duration_seconds > 0, trip_distance::DOUBLE * 3600 / duration_seconds, NULL) AS speed_mph
FROM yellow_trips_clean
LEFT JOIN taxi_zones AS origin ON origin.location_id = pu_location_id
LEFT JOIN taxi_zones AS destination ON destination.location_id = do_location_id
LEFT JOIN trip_codes ON code_set = 'payment_type' AND code_value = payment_type
