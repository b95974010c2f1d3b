SELECT * FROM raw_trips_clean
