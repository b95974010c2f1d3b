SELECT * FROM yellow_trips_clean
