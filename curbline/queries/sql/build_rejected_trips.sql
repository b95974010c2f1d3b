SELECT * FROM raw_trips_staged WHERE reason_flag <> 'Valid'
