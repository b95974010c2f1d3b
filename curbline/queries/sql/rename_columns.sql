SELECT * EXCLUDE (trip_id, reason_flag) REPLACE (
    make_timestamp(pickup_datetime // 1000) AS pickup_datetime,
    make_timestamp(dropoff_datetime // 1000) AS dropoff_datetime
)
FROM yellow_trips_next_staged
