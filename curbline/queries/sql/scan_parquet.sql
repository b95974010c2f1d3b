SELECT * FROM yellow_trips_next
