SELECT *, count(*) OVER (PARTITION BY trip_id) AS n_copies
FROM yellow_trips_clean
QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY
        passenger_count NULLS FIRST, trip_distance NULLS FIRST, rate_code_id NULLS FIRST,
        payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST,
        mta_tax NULLS FIRST, tip_amount NULLS FIRST, tolls_amount NULLS FIRST,
        improvement_surcharge NULLS FIRST, congestion_surcharge NULLS FIRST,
        airport_fee NULLS FIRST
) = 1
