SELECT
    trip_id, vendor_id, pickup_datetime, dropoff_datetime, total_amount,
    pu_location_id, do_location_id, store_and_fwd_flag
FROM raw_trips_staged
