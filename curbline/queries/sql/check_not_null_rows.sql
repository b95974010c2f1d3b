SELECT * FROM yellow_trips_staged WHERE passenger_count IS NULL
