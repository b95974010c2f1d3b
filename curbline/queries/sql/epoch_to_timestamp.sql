SELECT
    pickup_nanos,
    dropoff_nanos,
    make_timestamp(pickup_nanos // 1000 - (pickup_nanos % 1000 < 0)::INTEGER) AS pickup_datetime,
    make_timestamp(dropoff_nanos // 1000 - (dropoff_nanos % 1000 < 0)::INTEGER) AS dropoff_datetime
FROM (SELECT pickup_datetime AS pickup_nanos, dropoff_datetime AS dropoff_nanos FROM raw_trips_staged)
