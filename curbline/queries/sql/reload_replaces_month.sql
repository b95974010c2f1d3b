SELECT * FROM yellow_trips_next_staged
