SELECT trip_id, count(*) AS n_records, count(*) FILTER (reason_flag = 'Valid') AS n_valid
FROM yellow_trips_staged GROUP BY trip_id HAVING count(*) > 1
