SELECT pu_location_id, do_location_id, count(*) AS trips FROM yellow_trips_staged GROUP BY ALL
