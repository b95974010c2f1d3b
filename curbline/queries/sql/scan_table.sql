SELECT * FROM raw_trips
