SELECT * FROM raw_trips_staged
