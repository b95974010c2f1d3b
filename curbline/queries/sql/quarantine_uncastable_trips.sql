WITH fitting AS (
    SELECT * FROM yellow_trips_next_valid
    WHERE coalesce(greatest(
        abs(fare_amount), abs(extra), abs(mta_tax), abs(tip_amount), abs(tolls_amount),
        abs(improvement_surcharge), abs(total_amount), abs(congestion_surcharge),
        abs(airport_fee)
    ), 0) < 99999999.995::DOUBLE AND trip_distance < 999999.99995::DOUBLE
)
SELECT * REPLACE (
    round(passenger_count)::BIGINT AS passenger_count,
    trip_distance::VARCHAR::DECIMAL(10, 4) AS trip_distance,
    round(rate_code_id)::BIGINT AS rate_code_id,
    payment_type::BIGINT AS payment_type,
    fare_amount::VARCHAR::DECIMAL(10, 2) AS fare_amount,
    extra::VARCHAR::DECIMAL(10, 2) AS extra,
    mta_tax::VARCHAR::DECIMAL(10, 2) AS mta_tax,
    tip_amount::VARCHAR::DECIMAL(10, 2) AS tip_amount,
    tolls_amount::VARCHAR::DECIMAL(10, 2) AS tolls_amount,
    improvement_surcharge::VARCHAR::DECIMAL(10, 2) AS improvement_surcharge,
    total_amount::VARCHAR::DECIMAL(10, 2) AS total_amount,
    congestion_surcharge::VARCHAR::DECIMAL(10, 2) AS congestion_surcharge,
    airport_fee::VARCHAR::DECIMAL(10, 2) AS airport_fee
)
FROM fitting
