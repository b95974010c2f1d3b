SELECT
    pu_location_id,
    do_location_id,
    count(*) AS trips,
    list(seconds ORDER BY seconds)[ceil(count(*) / 2)::BIGINT] AS median_seconds,
    list(seconds ORDER BY seconds)[ceil(9 * count(*) / 10)::BIGINT] AS p90_seconds,
    avg(fare_amount) AS mean_fare
FROM (
    SELECT *, floor((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1000000)::BIGINT AS seconds
    FROM yellow_trips_clean
    WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND dropoff_datetime > pickup_datetime
)
GROUP BY pu_location_id, do_location_id
