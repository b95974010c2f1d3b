SELECT * FROM yellow_trips_staged WHERE reason_flag <> 'Valid'
