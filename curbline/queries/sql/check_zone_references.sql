SELECT column_name, location_id, count(*) AS n_records, count(*) FILTER (reason_flag = 'Valid') AS n_valid
FROM (SELECT pu_location_id, do_location_id, reason_flag FROM yellow_trips_staged)
    UNPIVOT (location_id FOR column_name IN (pu_location_id, do_location_id))
WHERE location_id NOT IN (SELECT location_id FROM taxi_zones)
GROUP BY ALL
