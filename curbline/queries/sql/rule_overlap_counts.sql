SELECT
    vendor_id,
    pickup_datetime IS NULL AS no_pickup,
    dropoff_datetime IS NULL AS no_dropoff,
    coalesce(trip_distance <= 0, true) AS bad_distance,
    reason_flag,
    count(*) AS n_rows
FROM yellow_trips_staged GROUP BY ALL
