SELECT
    make_timestamp(pickup_datetime // 1000)::DATE AS pickup_date,
    vendor_id,
    count(*) AS n_rows,
    count(*) FILTER (reason_flag = 'Valid') AS n_valid,
    count(*) FILTER (reason_flag = 'Invalid pickup_datetime') AS n_no_pickup,
    count(*) FILTER (reason_flag = 'Invalid dropoff_datetime') AS n_no_dropoff,
    count(*) FILTER (reason_flag = 'Invalid trip_distance') AS n_bad_distance,
    (n_rows - n_valid) / n_rows AS reject_rate
FROM yellow_trips_staged GROUP BY pickup_date, vendor_id
