SELECT pickup_datetime, dropoff_datetime, trip_distance, reason_flag FROM raw_trips_staged
